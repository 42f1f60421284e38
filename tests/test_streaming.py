"""Streaming loads: checkpointed progress and exactly-once appends."""

from __future__ import annotations

import datetime as dt
import sqlite3

import pytest
from pyspark.sql import types as T
from sluice.sources.follow import Followed, follow_query
from sluice.streaming.jobs import work_orders_stream_load
from sluice.streaming.loads import StreamLoad, batch_writer, run_stream_load
from sluice.workspace import new_database, new_folder, qualified


def write_part(spark, folder, rows):
    spark.createDataFrame(rows, "id int, v string").coalesce(1).write.mode("append").parquet(folder)


def test_restart_continues_without_loss_or_repeats(spark, tmp_path):
    src = str(tmp_path / "src")
    write_part(spark, src, [(1, "a"), (2, "b")])
    write_part(spark, src, [(2, "b"), (3, "c")])  # a repeated row stays repeated
    db = new_database(spark, "stream")
    load = StreamLoad(qualified(db, "h"), new_folder(spark, "ckpt"), "s")
    schema = spark.read.parquet(src).schema

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)

    run_stream_load(stream(), load)
    first = spark.table(load.history).count()
    write_part(spark, src, [(4, "d")])
    run_stream_load(stream(), load)
    rows = sorted((r.id, r.v) for r in spark.table(load.history).collect())
    assert first == 4
    assert rows == [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (4, "d")]
    runs = [r[0] for r in spark.table(load.history).select("_ingest__run_id").distinct().collect()]
    assert len(runs) == 3


def test_replayed_batch_is_not_appended_twice(spark):
    db = new_database(spark, "stream")
    load = StreamLoad(qualified(db, "h"), new_folder(spark, "ckpt"), "s")
    write = batch_writer(load)
    batch = spark.createDataFrame([(1, "a")], "id int, v string")
    write(batch, 7)
    write(batch, 7)
    write(batch, 8)
    h = spark.table(load.history)
    assert h.count() == 2
    assert h.schema["_ingest__load_time"].dataType.typeName() == "timestamp_ntz"
    assert all(r[0] <= dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) for r in h.select("_ingest__load_time").collect())


ORDERS = T.StructType([T.StructField("id", T.LongType()), T.StructField("seen", T.LongType())])


def orders_in(path, rows=()):
    with sqlite3.connect(path) as db:
        db.execute("CREATE TABLE IF NOT EXISTS orders (id INTEGER, seen INTEGER)")
        db.executemany("INSERT INTO orders VALUES (?, ?)", rows)
    db.close()


def test_a_followed_table_is_read_once_across_stops(spark, tmp_path):
    path = str(tmp_path / "orders.db")
    orders_in(path)
    source = Followed(lambda: sqlite3.connect(path), "SELECT id, seen FROM orders", "seen", ORDERS, rows_per_part=10)
    load = StreamLoad(qualified(new_database(spark, "followed"), "h"), new_folder(spark, "ckpt"), "s")

    def stop_late(batch, batch_id):
        batch_writer(load)(batch, batch_id)
        raise RuntimeError("stopped here")

    run_stream_load(follow_query(spark, source), load)  # an empty table
    want = []
    for step, first in enumerate((0, 100, 200)):
        new = [(first + i, first + i // 7) for i in range(50)] + [(first + 90, first + 7)] * 30
        orders_in(path, [*new, (first + 99, None)])  # a row without a mark is never taken
        want += new
        if step == 1:
            late = follow_query(spark, source).writeStream.foreachBatch(stop_late).option("checkpointLocation", load.checkpoint)
            with pytest.raises(Exception, match="stopped here"):
                late.trigger(availableNow=True).start().awaitTermination()
            orders_in(path, [(500, 150)])  # arrives before the restart, past the mark of the stopped batch
            want.append((500, 150))
        run_stream_load(follow_query(spark, source), load)
        run_stream_load(follow_query(spark, source), load)  # nothing new
        assert sorted((r.id, r.seen) for r in spark.table(load.history).collect()) == sorted(want)


def test_parts_of_a_followed_table_cover_each_row_once(tmp_path):
    path = str(tmp_path / "orders.db")
    orders_in(path, [(i, min(i, 40) if i % 9 else None) for i in range(100)])
    source = Followed(lambda: sqlite3.connect(path), "SELECT id, seen FROM orders", "seen", ORDERS, rows_per_part=8)
    parts = source.parts(3, 40)
    read = [row for part in parts for row in source.fetch(*source.select("*", *part))]
    assert len(parts) > 3 and sorted(read) == [(i, min(i, 40)) for i in range(4, 100) if i % 9]


def test_a_mark_must_have_an_order_that_text_can_hold(spark):
    columns = T.StructType([T.StructField("v", T.BinaryType())])
    with pytest.raises(ValueError, match="cannot be a mark"):
        follow_query(spark, Followed(lambda: None, "SELECT v FROM t", "v", columns))
