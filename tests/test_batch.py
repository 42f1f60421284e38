"""A batch that stops is run again without loading anything twice."""

import datetime as dt

from sluice.plans import batch
from sluice.plans.pipeline import stage_load
from sluice.workspace import new_database, qualified

EARLIER = (
    "run_id string, job_name string, source_env string, slice_key string, status string, load_time timestamp_ntz, "
    "mark_value timestamp_ntz, rows_loaded bigint, tool_version string"
)


def marks_of(name):
    return lambda runs: runs.where(f"job_name = '{name}' AND status = 'done'").groupBy("slice_key").agg({"mark_value": "max"}).toDF("slice_key", "mark_value")


def test_a_stopped_batch_goes_on(spark, monkeypatch):
    db = new_database(spark, "batch")
    day = [dt.datetime(2024, 1, n) for n in range(1, 6)]
    src = spark.createDataFrame([("a", day[2]), ("a", day[3]), ("b", day[0]), ("c", day[4])], "site string, at timestamp_ntz")
    earlier = spark.createDataFrame([("r", "one", "prod", s, "done", day[0], day[1], 1, "v") for s in "ab"], EARLIER)
    asked = []

    def stage(run, marks):
        asked.append(run.run_id)
        m = marks.withColumnRenamed("slice_key", "site")
        return stage_load(spark, src.join(m, "site").where("at > mark_value").select("site", "at"), db, "one", run)

    def fails(run, marks):
        raise RuntimeError("source is away")

    loads = [batch.NightlyLoad("two", "two", fails), batch.NightlyLoad("one", "one", stage, marks_of("one"), "site", "at")]
    real = batch.append_rows

    def stops(spark, df, table):
        if "done" in df.columns or df.columns[0] == "slice_key" and not df.where("status = 'done'").isEmpty():
            raise KeyboardInterrupt
        real(spark, df, table)

    with monkeypatch.context() as m:  # stops after the load has published, before it is logged
        m.setattr(batch, "append_rows", stops)
        try:
            batch.run_batch(spark, db, loads, earlier, 1)
        except KeyboardInterrupt:
            pass
    for night in (1, 1, 2):
        log = batch.run_batch(spark, db, loads, earlier, night)
    done = sorted((r.night, r.slice_key, r.rows_loaded, r.mark_value) for r in log.where("status = 'done'").collect())
    assert done == [(1, "a", 2, day[3]), (1, "b", 0, day[1]), (2, "a", 0, day[3]), (2, "b", 0, day[1])]
    assert spark.table(qualified(db, "one")).count() == 2 and asked == ["one-night-0001", "one-night-0002"]
    assert {r.message for r in log.where("status = 'error'").collect()} == {"source is away"}
