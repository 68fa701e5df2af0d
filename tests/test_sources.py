"""CSV and JSON-lines round trips, and atomic publication of table sets."""

import datetime
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vicinity.sources import text_files

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("n", T.IntegerType()),
    ]
)

# Made-up rows with awkward text: delimiters, quotes, line breaks, padding,
# accents, emoji, empty strings and NULLs.
ROWS = [
    (1, 'Loft, "quiet"', datetime.date(2024, 1, 5), datetime.datetime(2024, 1, 5, 10, 0, 0, 123456), 29.95, 3),
    (2, "line one\nline two\r\nline three", None, None, None, None),
    (3, "  padded  ", datetime.date(2025, 10, 1), datetime.datetime(2025, 10, 1, 23, 59, 59), -1e-7, 0),
    (4, "", datetime.date(2024, 2, 29), datetime.datetime(2024, 2, 29, 0, 0), 1.0 / 3.0, -5),
    (5, None, None, None, 12345678.901, 7),
    (6, "Café \U0001F600 über", datetime.date(2024, 3, 1), datetime.datetime(2024, 3, 1, 12, 0), 0.0, 1),
    (6, "Café \U0001F600 über", datetime.date(2024, 3, 1), datetime.datetime(2024, 3, 1, 12, 0), 0.0, 1),
    (7, '"', None, None, None, None),
    (8, "N/A", None, None, None, None),
]


def scratch():
    return tempfile.mkdtemp(prefix="vicinity-io-")


def test_csv_round_trip_is_lossless(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    path = os.path.join(scratch(), "out")
    text_files.write_csv(df, path)
    back = text_files.read_csv(spark, path, SCHEMA)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_csv_reads_by_header_name(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).select("n", "name", "x", "at", "day", "id")
    path = os.path.join(scratch(), "out")
    text_files.write_csv(df, path)
    back = text_files.read_csv(spark, path, SCHEMA)
    assert back.columns == [f.name for f in SCHEMA.fields]
    assert back.count() == len(ROWS)


def test_staged_read_turns_tokens_into_null(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(scratch(), "out")
    text_files.write_csv(df, path)
    back = text_files.read_csv(spark, path, SCHEMA, missing_tokens=("", "N/A"))
    names = {r["id"]: r["name"] for r in back.collect()}
    assert names[8] is None and names[4] is None and names[3] == "  padded  "


def test_malformed_fields_are_null(spark):
    """One good row and one in which no field fits its type, made up for the test."""
    path = os.path.join(scratch(), "bad")
    spark.createDataFrame(
        [("1", "2024-02-29", "2024-02-29", "1.5"), ("one", "2024-02-30", "soon", "1,5")],
        "id string, day string, other string, x string",
    ).write.option("header", True).csv(path)
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("day", T.DateType()),
            T.StructField("other", T.TimestampType()),
            T.StructField("x", T.DoubleType()),
        ]
    )
    rows = {tuple(r) for r in text_files.read_csv(spark, path, schema).select("id", "day", "x").collect()}
    assert rows == {(1, datetime.date(2024, 2, 29), 1.5), (None, None, None)}


def test_single_file_export_has_one_header(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    path = os.path.join(scratch(), "one")
    text_files.write_csv(df, path, single_file=True)
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        text = fh.read()
    assert text.count("id,name,day,at,x,n") == 1 and text.startswith("id,name,day,at,x,n")


def test_large_tables_are_written_as_many_files(spark, monkeypatch):
    monkeypatch.setattr(text_files, "FILE_FIELDS", 200)
    path = os.path.join(scratch(), "many")
    text_files.write_csv(spark.range(1000).selectExpr("id", "'a\nb' AS name").coalesce(1), path)
    assert len(glob.glob(os.path.join(path, "part-*"))) == 10
    assert text_files.read_csv(spark, path).where("name = 'a\nb'").select("id").distinct().count() == 1000


def test_json_lines_round_trip_keeps_nested_nulls(spark):
    schema = T.StructType(
        [
            T.StructField("k", T.StringType()),
            T.StructField("attrs", T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])),
        ]
    )
    rows = [("1", None), ("2", ("u'free'", None)), ("3", (None, None)), ("4", ("", "é"))]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch(), "json")
    text_files.write_json_lines(df.withColumn("extra", F.lit(1)), path)
    back = text_files.read_json_lines(spark, path, schema)
    got = {r["k"]: r["attrs"] for r in back.collect()}
    assert got["1"] is None
    assert tuple(got["2"]) == ("u'free'", None)
    assert got["3"] is not None and tuple(got["3"]) == (None, None)
    assert tuple(got["4"]) == ("", "é")
