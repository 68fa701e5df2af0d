"""Types worked out from text, and named tables that survive a failed load."""

import pytest
from pyspark.sql import functions as F
from vicinity.session import scratch_path
from vicinity.sources import text_files


def test_types_keep_every_value_as_written(spark):
    columns = {
        "whole": ["1", "-20", None],
        "long": ["1", "700000000000000001", None],
        "padded": ["007", "1", "2"],
        "real": ["1.5", "-0.25", "3.0"],
        "priced": ["1.50", "2.00", "3.10"],
        "flag": ["true", "false", None],
        "day": ["2024-02-29", None, "2025-01-01"],
        "no_day": ["2023-02-29", "2025-01-01", None],
        "moment": ["2024-02-29T01:02:03.000004Z", None, None],
        "blank": ["", "1", "2"],
        "none": [None, None, None],
    }
    text = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    path = scratch_path(spark, "csv")
    text_files.write_csv(text, path)
    read = text_files.read_csv(spark, path)
    assert dict(read.dtypes) == {
        "whole": "int", "long": "bigint", "padded": "string", "real": "double", "priced": "string",
        "flag": "boolean", "day": "date", "no_day": "string", "moment": "timestamp", "blank": "string",
        "none": "string",
    }
    back = read.withColumn("moment", F.date_format("moment", text_files.TIMESTAMP_FORMAT))
    back = back.select(*[F.col(c).cast("string") for c in columns])
    assert sorted(map(repr, back.collect())) == sorted(map(repr, text.collect()))


def test_checks_of_types_do_not_grow_with_the_columns(spark, monkeypatch):
    rows = [("7", "99999999999", "1.5", "1e5", "true", "True", "2024-02-29", "2024-02-30", "007", None, "-Infinity", "")]
    text = spark.createDataFrame(rows, ", ".join(f"c{i} string" for i in range(12)))
    tried, from_text = [], text_files._from_text

    def counted(value, kind):
        tried.append(kind)
        return from_text(value, kind)

    monkeypatch.setattr(text_files, "_from_text", counted)
    kinds = [kind for _, kind in text_files.work_out_types(text).dtypes]
    assert kinds == [
        "int", "bigint", "double", "string", "boolean", "string", "date", "string", "string", "string", "double", "string"
    ]
    assert len(tried) <= len(text_files.WORKED_OUT) + 12
