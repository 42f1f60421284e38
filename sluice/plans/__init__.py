"""Load jobs and the reports that watch them, each a function of
``(spark, source_dir)`` over the Parquet tables of a source folder."""
