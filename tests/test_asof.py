"""As-of joins against a plain loop, with ties, NULLs and a hot key that spans
many partitions."""

import random

import pytest
from pyspark.sql import functions as F

from hoistline.operators.asof import merge_asof


def _rows(seed, n):
    r = random.Random(seed)
    return [(i, r.choice([1, 1, 1, 1, 2, 3, None]), r.choice([None, *range(40)])) for i in range(n)]


def _nearest(row, others, direction):
    _, key, time = row
    if key is None or time is None:
        return None
    near = [(t, i) for i, k, t in others if k == key and t is not None and (t < time if direction == "backward" else t > time)]
    return (max(near) if direction == "backward" else min(near)) if near else None


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_nearest_rows_equal_a_plain_loop(spark, direction, partitions):
    left, right = _rows(1, 200), _rows(2, 60)
    schema = "id bigint, key bigint, time bigint"
    found = merge_asof(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), "key",
                       [F.col("time"), F.lit(None).cast("bigint")], [F.col("time"), F.col("id")],
                       ["time", "id"], direction, partitions=partitions)
    got = {r.id: r.nearest and tuple(r.nearest) for r in found.collect()}
    assert got == {row[0]: _nearest(row, right, direction) for row in left}


def test_equal_positions_are_not_before_each_other(spark):
    rows = spark.createDataFrame([(1, 5), (1, 5), (1, 6)], "key bigint, id bigint")
    found = merge_asof(rows, rows, "key", [F.col("id")], [F.col("id")], ["id"])
    assert sorted((r.id, r.nearest and r.nearest.id) for r in found.collect()) == sorted(
        [(5, None), (5, None), (6, 5)], key=str)


def test_empty_sides(spark):
    rows = spark.createDataFrame([(1, 5)], "key bigint, id bigint")
    for left, right, n in ((rows, rows.limit(0), 1), (rows.limit(0), rows, 0)):
        found = merge_asof(left, right, "key", [F.col("id")], [F.col("id")], ["id"]).collect()
        assert len(found) == n and all(r.nearest is None for r in found)
    with pytest.raises(ValueError):
        merge_asof(rows, rows, "key", [F.col("id")], [F.col("id")], ["id"], "sideways")
