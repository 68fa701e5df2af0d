"""Deliveries of several files are taken as a whole, so that batches don't grow with the files."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, spark_rows
from vicinity.plans.pipeline import Pipeline
from vicinity.session import local_path, scratch_path
from vicinity.sources.tables import read_table
from vicinity.streaming import jobs


@pytest.fixture(scope="module")
def feed(spark, tiny):
    path = scratch_path(spark, "feed")
    for remainder in range(2):
        part = read_table(spark, tiny, "listings_raw").where(f"id % 2 = {remainder}")
        part.repartition(3).write.mode("append").parquet(path)
    return path


@pytest.mark.parametrize(
    ("name", "folder"),
    [
        ("stream_clean_listings", "listings_clean"),
        ("stream_nearby_features", "nearby_features"),
        ("stream_price_drops", "price_drops"),
        ("stream_scrape_counts", "scrape_counts"),
    ],
)
def test_a_batch_takes_a_delivery(spark, tiny, feed, name, folder):
    root = scratch_path(spark, "streams")
    tables = [tiny] if name == "stream_nearby_features" else []
    getattr(jobs, name)(spark, feed, *tables, root, files_per_batch=3)
    batches = os.listdir(os.path.join(local_path(root), "_checkpoints", folder, "sources", "0"))
    assert sorted(b for b in batches if b.isdigit()) == ["0", "1"]


@pytest.mark.parametrize("name", ["price_drops", "scrape_counts"])
def test_state_is_kept_in_as_few_parts_as_asked_for(spark, feed, name):
    root, usual = scratch_path(spark, "streams"), spark.conf.get("spark.sql.shuffle.partitions")
    getattr(jobs, f"stream_{name}")(spark, feed, root, files_per_batch=3, partitions=2)
    parts = os.listdir(os.path.join(local_path(root), "_checkpoints", name, "state", "0"))
    assert sorted(p for p in parts if p.isdigit()) == ["0", "1"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual


def test_batches_are_written_in_as_few_files_as_asked_for(spark, tiny, feed):
    root = scratch_path(spark, "streams")
    jobs.stream_nearby_features(spark, feed, tiny, root, files_per_batch=3, partitions=2)
    for batch in glob.glob(os.path.join(local_path(root), "nearby_features/runs/log/batch-*/*")):
        assert 1 <= len(glob.glob(f"{batch}/part-*")) <= 2


def test_snapshots_without_an_id_have_no_nearby_features(spark, tiny):
    raw = read_table(spark, tiny, "listings_raw")
    path = scratch_path(spark, "feed")
    raw.withColumn("id", F.when(F.col("id") % 3 > 0, F.col("id"))).coalesce(1).write.parquet(path)
    found = jobs.stream_nearby_features(spark, path, tiny)
    expected = Pipeline(spark, tiny).nearby.where("id % 3 > 0")
    assert_same_rows(spark_rows(found), spark_rows(expected.select(found.columns)))


def test_late_rows_are_routed_while_scrapes_are_counted(spark, feed, monkeypatch):
    together, finish = [], jobs.finish

    def noted(*queries):
        together.append(len(queries))
        finish(*queries)

    monkeypatch.setattr(jobs, "finish", noted)
    root = scratch_path(spark, "streams")
    jobs.stream_scrape_counts(spark, feed, root, files_per_batch=3, partitions=2)
    assert together == [2]
    assert jobs.late_table(spark, root).read() is not None
