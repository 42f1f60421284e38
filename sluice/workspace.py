"""Where a job keeps its tables.

Jobs publish into catalog databases. A database is created at a location
under the session's shared folder (``spark.checkpoint.dir``), so every
executor sees the same files and a lost executor loses nothing that was
committed. The setting is read from the session, never invented here.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``; where
    that is unset, a local session uses its warehouse folder, and a cluster is
    refused, as its machines might not share one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def quote_ident(name: str) -> str:
    """Back-quote one identifier part for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{quote_ident(database)}.{quote_ident(table)}"


def new_database(spark: SparkSession, label: str) -> str:
    """Create a fresh database for one run of a job and return its name.

    Its files live in ``<spark.checkpoint.dir>/sluice/<label>-<id>``.
    """
    token = uuid.uuid4().hex[:12]
    safe = re.sub(r"[^a-z0-9_]", "_", label.lower())
    name = f"sluice_{safe}_{token}"
    location = f"{shared_root(spark)}/sluice/{safe}-{token}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(name)} LOCATION '{location}'")
    return name


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for files one run writes."""
    safe = re.sub(r"[^a-z0-9_]", "_", label.lower())
    return f"{shared_root(spark)}/sluice/{safe}-{uuid.uuid4().hex[:12]}"
