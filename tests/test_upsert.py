"""The streaming sink: replayed batches, late rows and removals."""

import tempfile

from pyspark.sql import functions as F

from vicinity.streaming.upsert import LIVE, UpsertTable


def rows(spark, data):
    return spark.createDataFrame(data, "id long, scrape_id long, v string").withColumn(LIVE, F.lit(True))


def test_replay_and_late_rows_change_nothing(spark):
    table = UpsertTable(spark, tempfile.mkdtemp(prefix="vicinity-upsert-"), ["id"], "scrape_id")
    table.apply_batch(rows(spark, [(1, 20, "b"), (2, 5, "x")]), 0)
    table.apply_batch(rows(spark, [(1, 10, "a")]), 1)  # late: smaller scrape id
    table.apply_batch(rows(spark, [(1, 10, "a"), (3, 1, "z")]), 1)  # replay of batch 1 is skipped
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == [(1, 20, "b"), (2, 5, "x")]
    table.apply_batch(rows(spark, [(3, 1, "z"), (3, 1, "z")]), 2)
    table.compact()
    table.apply_batch(rows(spark, [(2, 6, "y")]), 3)
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == [(1, 20, "b"), (2, 6, "y"), (3, 1, "z")]


def test_newer_removal_hides_key(spark):
    table = UpsertTable(spark, tempfile.mkdtemp(prefix="vicinity-upsert-"), ["id"], "scrape_id")
    table.apply_batch(rows(spark, [(1, 1, "a"), (2, 1, "b")]), 0)
    gone = spark.createDataFrame([(1, 2, None)], "id long, scrape_id long, v string").withColumn(LIVE, F.lit(False))
    table.apply_batch(gone, 1)
    assert sorted(r["id"] for r in table.read().collect()) == [2]


def test_all_batches_are_read_in_one_scan(spark):
    table = UpsertTable(spark, tempfile.mkdtemp(prefix="vicinity-upsert-"), ["id"], "scrape_id")
    for batch in range(3):
        table.apply_batch(rows(spark, [(batch, 1, "a")]), batch)
    read = table.read()
    assert read._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    assert sorted(r["id"] for r in read.collect()) == [0, 1, 2]
