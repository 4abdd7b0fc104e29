"""The streaming ingest loads every inspection once across stops and restarts."""

import datetime as dt
import os
import uuid

from hoistline.session import work_dir
from hoistline.streaming.inspections import INSPECTION_SCHEMA, start_ingest


def _rows(start, stop, day):
    # Made-up inspection rows; every fourth has no device.
    return [(i, i % 4 or None, dt.datetime(2020, 1, day), "DV-Periodic Check", "Passed")
            for i in range(start, stop)]


def test_restart_neither_loses_nor_doubles(spark):
    root = os.path.join(work_dir(spark), f"stream-{uuid.uuid4().hex}")
    landing, table, ckpt = (os.path.join(root, p) for p in ("in", "table", "ckpt"))
    files = [_rows(0, 50, 10), _rows(40, 90, 11), _rows(90, 120, 12),
             _rows(0, 10, 1),  # late copies of rows already loaded
             _rows(120, 130, 2) + _rows(120, 130, 2)]  # a late file holding repeats

    def land(rows):
        spark.createDataFrame(rows, INSPECTION_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    for rows in files[:2]:
        land(rows)
    start_ingest(spark, landing, table, ckpt, available_now=True).awaitTermination()
    for rows in files[2:4]:
        land(rows)
    q = start_ingest(spark, landing, table, ckpt, available_now=True)
    q.awaitTermination()
    land(files[4])
    start_ingest(spark, landing, table, ckpt, available_now=True).awaitTermination()
    # A restart with nothing new changes nothing.
    start_ingest(spark, landing, table, ckpt, available_now=True).awaitTermination()
    out = spark.read.parquet(table)
    ids = [r["inspection_id"] for r in out.collect()]
    assert sorted(ids) == list(range(130))
