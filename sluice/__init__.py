"""sluice: extract-and-load jobs expressed as Spark DataFrame plans.

A load job has one shape::

    high-water marks -> source -> conform names and types
        -> raw JSON copy and run lineage -> stage -> publish -> report

Every step is a DataFrame transformation or a Spark write, so the row data
never passes through the driver; only small results (marks, manifests,
run reports) are collected.
"""

__version__ = "0.1.0"
