"""Operators on small hand-made rows with hand-computed results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hoistline.functions import concat_text, slice_text
from hoistline.operators import cleaning, profiling, relational, windows
from hoistline.operators.features import history_features
from hoistline.operators.ordering import rank_rows, with_global_rank
from hoistline.sources.files import normalize_columns

# Made-up inspections of four devices, with a tie, a NULL outcome and an undated row.
INSPECTION_ROWS = [
    (10, 1, dt.datetime(2015, 1, 5), "Periodic", "Follow up"),
    (10, 2, dt.datetime(2015, 3, 1), "Followup", "Passed"),
    (10, 3, dt.datetime(2016, 1, 10), "Periodic", "Shutdown"),
    (20, 4, dt.datetime(2015, 2, 1), "Initial", None),
    (20, 5, dt.datetime(2015, 2, 1), "Followup", "Passed"),
    (30, 6, dt.datetime(2015, 6, 1), "Periodic", "Passed"),
    (40, 7, None, "Periodic", "Follow up"),
    (40, 8, dt.datetime(2014, 12, 31), "Periodic", "Passed"),
]
INSPECTION_SCHEMA = ("device long, id long, date timestamp_ntz, type string, outcome string")


@pytest.fixture
def events(spark):
    return spark.createDataFrame(INSPECTION_ROWS, INSPECTION_SCHEMA)


def test_collapse_rare_keeps_threshold_and_null(events):
    out = {r["id"]: r["outcome"] for r in cleaning.collapse_rare(events, "outcome", 2).collect()}
    assert out[3] == "Other"
    assert out[1] == "Follow up" and out[7] == "Follow up"
    assert out[4] is None


def test_collapse_rare_fraction_counts_null_rows(spark):
    rows = [(i, "common") for i in range(97)] + [(97, "rare"), (98, None), (99, None)]
    df = spark.createDataFrame(rows, "id long, v string")
    out = {r["id"]: r["v"] for r in cleaning.collapse_rare_fraction(df, "v", 0.02).collect()}
    assert out[97] == "Other" and out[98] is None and out[0] == "common"


@pytest.mark.parametrize("anchor,expected", [("earliest", {1, 4, 6, 8}), ("latest", {3, 5, 6, 8})])
def test_anchor_split(events, anchor, expected):
    split = windows.split_history(events, "device", "date", "id", anchor)
    assert {r["id"] for r in split.filter("role = 'anchor'").collect()} == expected


def test_first_per_group_takes_columns_independently(events):
    firsts = profiling.first_per_group(events, "device", ["date", "id"])
    row = firsts.filter("device = 20").first()
    assert row["id"] == 4 and row["outcome"] == "Passed"


def test_history_features_latest(events):
    collapsed = cleaning.collapse_rare(events, "outcome", 2)
    feats = {r["device"]: r for r in history_features(
        collapsed, "device", "date", "id", "type", "outcome", "latest").collect()}
    assert set(feats) == {10, 20, 40}
    assert [feats[d]["history_size"] for d in (10, 20, 40)] == [2, 1, 1]
    assert [feats[d]["label"] for d in (10, 20, 40)] == [0, 1, 1]
    assert feats[10]["type_counts"] == {"Periodic": 1, "Followup": 1}


def test_history_features_earliest_drops_unknown_anchor_outcome(events):
    feats = history_features(events, "device", "date", "id", "type", "outcome", "earliest")
    assert sorted(r["device"] for r in feats.collect()) == [10, 40]


def test_history_features_count_copies_of_history_rows(spark):
    rows = INSPECTION_ROWS + [INSPECTION_ROWS[0], INSPECTION_ROWS[2]]
    df = spark.createDataFrame(rows, INSPECTION_SCHEMA)
    feats = {r["device"]: r for r in history_features(
        df, "device", "date", "id", "type", "outcome", "latest").collect()}
    # The repeated anchor (id 3) stays out; the repeated history row counts twice.
    assert feats[10]["history_size"] == 3
    assert feats[10]["outcome_counts"] == {"Follow up": 2, "Passed": 1}


# Made-up address pairs: equal, long suffix, other street number, one and two NULLs.
ADDRESS_ROWS = [
    (1, "12 KING ST ON CA", "12 KING ST ON CA"),
    (2, "12 KING ST ON CA", "12 KING STREET ON CA"),
    (3, "12 KING ST ON CA", "99 BAY ST ON CA"),
    (4, "12 KING ST ON CA", None),
    (5, None, None),
]


def test_address_mismatch_and_reconcile(spark):
    df = spark.createDataFrame(ADDRESS_ROWS, "device long, a string, b string")
    assert sorted(r["device"] for r in relational.column_mismatch(df, "a", "b").collect()) == [2, 3, 4, 5]
    kept = relational.reconcile_by_token(df, "device", "a", "b")
    assert sorted(r["device"] for r in kept.collect()) == [1, 2]
    assert profiling.mismatch_percent(df, "a", "b").first()["mismatch_percent"] == 80.0


def test_normalize_columns_and_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`Risk Score` int, `Earliest_Inspection_Date` int")
    assert normalize_columns(df).columns == ["RISKSCORE", "EARLIEST_INSPECTION_DATE"]
    clash = spark.createDataFrame([(1, 2)], "`Device Id` int, `DEVICEID` int")
    with pytest.raises(ValueError):
        normalize_columns(clash)


def test_impute_from_group(spark):
    rows = [(1, 1, 3.0), (2, 1, None), (3, 1, 7.0), (4, 2, None), (5, None, None)]
    df = spark.createDataFrame(rows, "id long, key long, score double")
    out = {r["id"]: r["filled"] for r in cleaning.impute_from_group(df, "key", "score", "filled").collect()}
    assert out == {1: 3.0, 2: 7.0, 3: 7.0, 4: None, 5: None}


def test_large_groups_strictly_more_than_five(spark):
    rows = [(1, i) for i in range(5)] + [(2, i) for i in range(6)] + [(None, 0)] * 7
    df = spark.createDataFrame(rows, "g long, i long")
    assert {r["g"] for r in windows.filter_large_groups(df, "g", 5).collect()} == {2}
    assert [r["g"] for r in profiling.frequent_groups(df, "g", 5).collect()] == [2]


def test_large_groups_by_sizes_of_joined_tables(spark):
    few = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "g long, place string")
    many = spark.createDataFrame([(1, i) for i in range(3)] + [(2, i) for i in range(5)], "g long, i long")
    sizes = spark.createDataFrame([(1, "a", 6), (2, "b", 5)], "g long, place string, size long")
    joined, keys = few.join(many, "g"), ["g", "place"]
    found = windows.filter_large_groups(joined, keys, 5, sizes)
    assert sorted(found.collect()) == sorted(windows.filter_large_groups(joined, keys, 5).collect())
    assert [r["g"] for r in found.collect()] == [1] * 6


def test_concat_text_fills_missing(spark):
    df = spark.createDataFrame([(None, None), ("a", None)], "x string, y string")
    assert [r[0] for r in df.select(concat_text(["x", "y"])).collect()] == ["   ", "a  "]


def test_slice_text_matches_python_slices(spark):
    texts = ["12 KING ST TORONTO ON CA", "ABCD", "ABC", "A", "", "X ON CA "]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(slice_text("s", -5, -3), slice_text("s", -2)).collect()
    assert [(r[0], r[1]) for r in got] == [(t[-5:-3], t[-2:]) for t in texts]


def test_global_rank_is_a_permutation_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"),
                                     (F.col("id") % 3).alias("tie"))
    order = [F.col("tie").asc(), F.col("k").asc()]
    for parts in (1, 7):
        ranked = with_global_rank(df.repartition(parts), order, "pos").collect()
        by_pos = sorted(ranked, key=lambda r: r["pos"])
        assert [r["pos"] for r in by_pos] == list(range(1, 5001))
        assert [(r["tie"], r["k"]) for r in by_pos] == sorted((r["tie"], r["k"]) for r in ranked)


def test_rank_rows_small_table(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "v string, n long")
    ranked = rank_rows(df, [F.col("n").desc(), F.col("v").asc()], "rank").collect()
    assert {r["v"]: r["rank"] for r in ranked} == {"c": 1, "a": 2, "b": 3}


def test_first_appearance_codes(events):
    codes = {r["outcome"]: r["code"] for r in
             cleaning.first_appearance_codes(events, "outcome", ["date", "id"]).collect()}
    assert codes == {"Passed": 0, "Follow up": 1, "Shutdown": 2}


def test_one_hot_suffixes_case_variants(spark):
    df = spark.createDataFrame([("Follow up",), ("Follow Up",), (None,)], "o string")
    out = cleaning.one_hot(df, ["o"])
    assert out.columns == ["o_Follow Up", "o_Follow up~2"]
    assert [tuple(r) for r in out.collect()] == [(0, 1), (1, 0), (0, 0)]


def test_membership_flag_and_anti_join_ignore_null_keys(spark):
    left = spark.createDataFrame([(1,), (2,), (2,), (3,)], "k long")
    right = spark.createDataFrame([(2,), (2,), (None,)], "k long")
    flags = sorted((r["k"], r["hit"]) for r in relational.membership_flag(left, right, "k", "hit").collect())
    assert flags == [(1, False), (2, True), (2, True), (3, False)]
    assert sorted(r["k"] for r in relational.anti_join(left, right, "k").collect()) == [1, 3]


def test_skew_safe_left_join_equals_left_join(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k long, l string")
    right = spark.createDataFrame([(1, 10), (1, 11), (3, 30), (None, 0)], "k long, r long")
    plain = sorted(map(tuple, relational.merge_left(left, right, "k").collect()), key=str)
    split = sorted(map(tuple, relational.merge_left(left, right, "k", skewed_right=True).collect()), key=str)
    assert plain == split


def test_month_histogram_has_twelve_months(spark):
    df = spark.createDataFrame([(dt.date(2015, 1, 3),), (dt.date(2016, 1, 9),), (None,)], "d date")
    out = profiling.month_histogram(df, "d").collect()
    assert len(out) == 12 and out[0]["month_name"] == "January" and out[0]["expiries"] == 2
    assert sum(r["expiries"] for r in out) == 2


def test_key_uniqueness_counts_null_as_a_value(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    row = profiling.key_uniqueness(df, "k").first()
    assert (row["non_null"], row["distinct_values"], row["null_rows"], row["unique"]) == (2, 2, 1, False)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join_with_a_hot_key(spark, how):
    # Key 7 holds a third of the large side; key 9 has no partner.
    big = spark.createDataFrame(
        [(7 if i % 3 == 0 else i % 50, i) for i in range(3000)] + [(9, -1), (None, -2)],
        "k long, v long").filter("k is null or k != 9 or v = -1")
    small = spark.createDataFrame([(k, k * 10) for k in range(50) if k != 9] + [(7, 71)],
                                  "k long, w long")
    assert relational.hot_keys(big, "k")
    plain = sorted(map(tuple, big.join(small, "k", how).collect()), key=repr)
    salted = sorted(map(tuple, relational.salted_join(big, small, "k", how).collect()), key=repr)
    assert salted == plain


def test_skew_safe_outer_join_equals_full_outer_join(spark):
    # Key 7 holds a third of the large side; keys 60 and None have no partner.
    big = spark.createDataFrame(
        [(7 if i % 3 == 0 else i % 40, i) for i in range(3000)] + [(60, -1), (None, -2)],
        "k long, v long")
    small = spark.createDataFrame([(k, k * 10) for k in range(30)] + [(7, 71), (99, 990)],
                                  "k long, w long")
    plain = relational.merge_outer(small, big, "k").select("k", "w", "v")
    skewed = relational.merge_outer_skewed(small, big, "k").select("k", "w", "v")
    assert sorted(map(tuple, skewed.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_more_than_ten_thousand_categories(spark):
    from hoistline.operators import cleaning, features

    many = spark.range(10_001).select(F.col("id").alias("device_id"), F.lit(1).alias("label"), F.create_map(
        F.format_string("k%05d", "id"), F.lit(2)).alias("counts"), F.format_string("k%05d", "id").alias("kind"))
    spec = features.discover_spec(many, ["counts"])
    rows = features.assemble_counts(many.where("device_id % 5000 = 0"), spec, "device_id").collect()
    assert all(len(r["features"]) == 10_001 and r["features"][r["device_id"]] == sum(r["features"]) == 2 for r in rows)
    assert {r["kind"] for r in cleaning.collapse_rare(many, "kind", 2).select("kind").distinct().collect()} == {"Other"}


def test_salted_join_keeps_null_keys_and_equals_the_plain_join(spark):
    from hoistline.operators.relational import salted_join

    big = spark.range(1000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 50).alias("k"), "id")
    small = spark.range(40).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    for how in ("inner", "left", "left_semi", "left_anti"):
        got, plain = salted_join(big, small, "k", how), big.join(small, "k", how)
        assert sorted(map(str, got.collect())) == sorted(map(str, plain.collect()))
