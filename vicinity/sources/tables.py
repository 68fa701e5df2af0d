"""Reading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vicinity.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema.

    The reader matches columns by name, so extra columns in the files are
    never read and a reordered file still lines up; no inference pass runs.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


class Inputs:
    """Lazily opened raw tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def listings_raw(self) -> DataFrame:
        return read_table(self.spark, self.folder, "listings_raw")

    @property
    def venues_raw(self) -> DataFrame:
        return read_table(self.spark, self.folder, "venues_raw")

    @property
    def neighbourhoods(self) -> DataFrame:
        return read_table(self.spark, self.folder, "neighbourhoods")

    @property
    def category_rules(self) -> DataFrame:
        return read_table(self.spark, self.folder, "category_rules")
