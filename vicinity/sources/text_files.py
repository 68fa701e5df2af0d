"""CSV and JSON-lines sources and sinks with one dialect both ways.

CSV dialect: a header row, fields quoted when they hold the delimiter, a quote
or a line break, quotes escaped by doubling, fields allowed to span lines, no
trimming of white space on either side.  NULL is written as an empty unquoted
field and the empty string as ``""``, so both survive a round trip.  Dates are
ISO dates; timestamps carry microseconds and an explicit UTC offset.

Files are read by header name: the header gives the column order, every
column is read as text, then selected and cast by name to the declared type.
Where no types are declared they are worked out, so that no value changes.
A multi-line CSV file cannot be split among readers, so large tables are written
as many files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vicinity.functions import text as X

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
}

#: Fields in a CSV file at most, about 50 to 100 MB.
FILE_FIELDS = 2_000_000

#: What the reader returns for a quoted empty field.  Spark turns any value
#: equal to ``nullValue`` (the empty string) into NULL, so quoted empties are
#: read as this marker first and mapped back to the empty string.
_EMPTY_MARKER = "\u0000\u0001empty\u0001\u0000"

_READ_OPTIONS = dict(
    {k: v for k, v in CSV_OPTIONS.items() if k not in ("lineSep",)}, emptyValue=_EMPTY_MARKER
)


def _as_text(df: DataFrame) -> DataFrame:
    """Every column as text, with timestamps in UTC with an explicit offset."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.date_format(c, TIMESTAMP_FORMAT)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, DATE_FORMAT)
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = c.cast("string")
        cols.append(c.cast("string").alias(f.name) if not isinstance(f.dataType, T.StringType) else c)
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write ``df`` as CSV in the dialect above.

    ``single_file`` funnels all rows into one writer task; only for results
    whose size the caller has bounded.  Otherwise no file has more than about
    ``FILE_FIELDS`` fields, so that no reader gets much more than others.
    """
    out = _as_text(df)
    rows = 0 if single_file else max(1, FILE_FIELDS // max(1, len(df.columns)))
    if single_file:
        out = out.repartition(1)
    out.write.mode(mode).options(**CSV_OPTIONS).option("maxRecordsPerFile", rows).csv(path)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header of the CSV files at ``path``."""
    return spark.read.options(**_READ_OPTIONS).option("inferSchema", "false").csv(path).columns


def _read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """CSV with every column as text; only empty unquoted fields are NULL."""
    names = csv_header(spark, path)
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = spark.read.options(**_READ_OPTIONS).schema(text_schema).csv(path)
    cols = [F.col(f"`{n}`") for n in names]
    return raw.select(*[F.when(c == _EMPTY_MARKER, F.lit("")).otherwise(c).alias(n) for c, n in zip(cols, names)])


#: Types a column of text may turn out to have, the first that fits is taken.
WORKED_OUT = ("int", "bigint", "double", "boolean", "date", "timestamp")


#: How values of each type look as text if they are written as Spark writes them.  Trying
#: other text costs an exception for each value.
_LOOKS = {
    "int": r"^-?\d{1,10}$",
    "bigint": r"^-?\d{1,19}$",
    "double": r"^(-?\d+\.|-?Infinity$|NaN$)",
    "boolean": r"^(true|false)$",
    "date": r"^[+-]?\d{4,}-\d\d-\d\d$",
    "timestamp": r"^[+-]?\d{4,}-\d\d-\d\dT",
}


def _from_text(text: Column, kind: str) -> Column:
    if kind == "timestamp":
        return F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
    return text.try_cast(kind)


def work_out_types(text: DataFrame) -> DataFrame:
    """Give columns of text the narrowest type that keeps every value as it is written.

    A type fits if each value, turned into it and back, is the same text again, so
    ``007`` and ``1.50`` stay text.  One pass checks all columns and types.  A
    column without any value stays text.
    """
    if not text.columns:
        return text
    # A row for each value: one short set of checks instead of one for each column.
    values = text.select(F.posexplode(F.array(*[F.col(f"`{name}`") for name in text.columns])).alias("at", "value"))
    value, checks = F.col("value"), []
    for kind in WORKED_OUT:
        back = _from_text(value, kind)
        back = F.date_format(back, TIMESTAMP_FORMAT) if kind == "timestamp" else back.cast("string")
        checks.append(F.bool_and(F.when(value.rlike(_LOOKS[kind]), back).eqNullSafe(value)).alias(kind))
    fits = {r["at"]: r for r in values.where("value IS NOT NULL").groupBy("at").agg(*checks).collect()}
    cols = []
    for at, name in enumerate(text.columns):
        kinds = [kind for kind in WORKED_OUT if at in fits and fits[at][kind]]
        value = F.col(f"`{name}`")
        cols.append((_from_text(value, kinds[0]) if kinds else value).alias(name))
    return text.select(*cols)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    missing_tokens: Iterable[str] | None = None,
) -> DataFrame:
    """Read CSV by header name and cast each column to ``schema``'s type.

    Without a schema all columns are read and their types worked out.
    ``missing_tokens``: whole-field values read as NULL (case-sensitive, no
    trimming), on top of empty unquoted fields.  A field that does not fit its
    type is NULL, too, so one malformed field never ends a job.
    """
    raw = _read_csv_text(spark, path)
    names = raw.columns if schema is None else [f.name for f in schema.fields]
    missing = set(names) - set(raw.columns)
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {sorted(missing)}")
    text = {n: F.col(f"`{n}`") for n in names}
    if missing_tokens is not None:
        tokens = list(missing_tokens)
        text = {n: X.missing_to_null(c, tokens) for n, c in text.items()}
    if schema is None:
        return work_out_types(raw.select(*[c.alias(n) for n, c in text.items()]))
    cols = []
    for f in schema.fields:
        c = text[f.name]
        if isinstance(f.dataType, T.TimestampType):
            c = F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT))
        elif isinstance(f.dataType, T.DateType):
            c = F.try_to_timestamp(c, F.lit(DATE_FORMAT)).cast("date")
        elif not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per row; NULL fields are left out of the object."""
    df.write.mode(mode).option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON lines with a declared (possibly nested) schema; extra fields are ignored.

    Without a schema the fields found in any line are read, with the types they
    are written in; text stays text, whatever it looks like.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("timestampFormat", TIMESTAMP_FORMAT)
    return (reader if schema is None else reader.schema(schema)).json(path)


def with_columns_of(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns a job needs, in its types; a column that ``df`` lacks is NULL.

    JSON leaves NULL fields out, so a column without any value is not in the file.
    """
    have = set(df.columns)
    return df.select(
        *[(F.col(f"`{f.name}`") if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
    )


def save_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> None:
    """Store frames as named tables of the session's catalog, replacing earlier ones.

    All frames are written to new folders under ``root`` first; only then do the
    names lead to them.  If a write fails, every name still opens its old table.
    Old files are left where they are.
    """
    paths = {name: f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}" for name in tables}
    for name, df in tables.items():
        df.write.parquet(paths[name])
    for name, path in paths.items():
        schema = spark.read.parquet(path).schema
        if spark.catalog.tableExists(name):
            if spark.table(name).schema == schema:
                spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
                spark.catalog.refreshTable(name)
                continue
            spark.sql(f"ALTER TABLE `{name}` RENAME TO `{name}_until_{uuid.uuid4().hex}`")
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def save_table(df: DataFrame, name: str, mode: str = "overwrite") -> None:
    """Store ``df`` as a named Parquet table in the session's catalog."""
    df.write.format("parquet").mode(mode).saveAsTable(name)
