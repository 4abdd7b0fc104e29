"""CSV and JSON round trips, header normalisation and ingest."""

import json
import os
import uuid

import pytest
from pyspark.sql import types as T

from hoistline.session import work_dir
from hoistline.sources.files import ingest, read_csv, read_json, read_table, write_csv

# Made-up texts with awkward white space, quoting, line breaks and accents.
ODD_TEXT = [" lead", "trail ", " ", "a,b", 'say "hi"', "line\nbreak", "café – ñ", "", None]


def _fresh(spark, name):
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex}")


def test_csv_round_trip_keeps_text_and_scores(spark):
    rows = [(i, t, 1.0 / 3 + i) for i, t in enumerate(ODD_TEXT)]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("t", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    df = spark.createDataFrame(rows, schema)
    path = write_csv(df, _fresh(spark, "csv"))
    back = {r["id"]: (r["t"], r["score"]) for r in read_csv(spark, path, schema, null_tokens=("",)).collect()}
    for i, t, s in rows:
        assert back[i] == ((t or None), s)


def test_csv_null_tokens_and_inferred_types(spark):
    path = _fresh(spark, "raw") + ".csv"
    with open(path, "w") as fh:
        fh.write("Device Id,licence status,Licence Expiry\n1,NA,0\n2, ACTIVE ,N/A\n3,,None\n")
    df = read_csv(spark, path, normalize=True)
    assert df.columns == ["DEVICEID", "LICENCESTATUS", "LICENCEEXPIRY"]
    assert dict(df.dtypes)["DEVICEID"] == "bigint"
    rows = sorted(map(tuple, df.collect()))
    assert rows == [(1, None, 0), (2, " ACTIVE ", None), (3, None, None)]


def test_ingested_text_comes_back_unchanged(spark):
    # Made-up codes that a number would not give back.
    columns = [["1.50", "2.25"], [" 7", "8"], ["+5", "5"], ["1e3", "2"], ["007", "8"], ["", "x"], ["-0", "1"]]
    path = _fresh(spark, "codes") + ".json"
    with open(path, "w") as fh:
        json.dump([{f"c{i}": c[k] for i, c in enumerate(columns)} | {"whole": str(k), "part": f"{k}.5"}
                   for k in range(2)], fh)
    out = ingest(spark, path, _fresh(spark, "codes_out"))
    back = read_csv(spark, out, null_tokens=())
    assert dict(back.dtypes)["WHOLE"] == "bigint" and dict(back.dtypes)["PART"] == "double"
    rows = back.orderBy("WHOLE").collect()
    assert [[r[f"C{i}"] for r in rows] for i in range(len(columns))] == columns


def test_ingest_rejects_unknown_suffix_and_collisions(spark):
    with pytest.raises(ValueError):
        read_table(spark, "/nowhere/file.txt")
    path = _fresh(spark, "clash") + ".csv"
    with open(path, "w") as fh:
        fh.write("Device Id,DEVICE ID\n1,2\n")
    with pytest.raises(ValueError):
        ingest(spark, path, _fresh(spark, "out"))


def test_json_document_ingest(spark):
    path = _fresh(spark, "doc") + ".json"
    records = [{"Device ID": 1, "Location of Device": "  12 KING ST", "device type": None},
               {"Device ID": 1, "Location of Device": "  12 KING ST", "device type": None},
               {"Device ID": 2, "Location of Device": "UNIT 4 9 BAY ST", "device type": "Escalator"}]
    with open(path, "w") as fh:
        json.dump(records, fh)
    out = ingest(spark, path, _fresh(spark, "json_out"))
    back = read_csv(spark, out, null_tokens=("",))
    assert sorted(back.columns) == ["DEVICEID", "DEVICETYPE", "LOCATIONOFDEVICE"]
    got = sorted((r["DEVICEID"], r["LOCATIONOFDEVICE"], r["DEVICETYPE"]) for r in back.collect())
    assert got == [(1, "  12 KING ST", None), (1, "  12 KING ST", None), (2, "UNIT 4 9 BAY ST", "Escalator")]


def test_json_columns_orientation(spark):
    path = _fresh(spark, "cols") + ".json"
    with open(path, "w") as fh:
        json.dump({"A": {"0": "x", "1": "y"}, "B": {"0": "1", "1": "2"}}, fh)
    df = read_json(spark, path, orient="columns")
    assert sorted((r["row"], r["A"], r["B"]) for r in df.collect()) == [("0", "x", "1"), ("1", "y", "2")]


def test_writers_refuse_existing_folder_by_default(spark):
    df = spark.createDataFrame([(1,)], "a long")
    path = write_csv(df, _fresh(spark, "once"))
    with pytest.raises(Exception):
        write_csv(df, path)
