"""An upsert table fed by micro-batches: keyed rows, newest version wins.

Storage is a log of change batches plus, after compaction, a base snapshot::

    <root>/runs/log/batch-<n>/<attempt>/    rows one micro-batch changed
    <root>/runs/base-<stamp>/base/<attempt>/ compacted snapshot

A batch is written once per batch id: a replayed batch (after a restart)
finds its record and is skipped, and a batch stopped mid-write leaves an
unrecorded folder that readers never see.  Reading merges base and batches
with the same ``latest_rows`` rule as batch jobs (greatest ``order`` per key),
which is commutative, associative and idempotent, so batch sizes, arrival
order, duplicates and replays do not change the table.  Rows carry a
``_live`` flag: a newer version marked not live removes the key.

Each batch writes only the rows it changed; no batch rewrites the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinity.operators.cleaning import latest_rows
from vicinity.sources import publish

LIVE = "_live"
LOG_RUN = "log"


class UpsertTable:
    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], order: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.order = order
        self.publisher = publish.Publisher(spark, self.root)

    @staticmethod
    def _batch_name(batch_id: int) -> str:
        return f"batch-{batch_id:012d}"

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of changed rows (with a ``_live`` column)."""
        name = self._batch_name(batch_id)
        if name in self.publisher.completed_stages(LOG_RUN, table=name):
            return
        merged = latest_rows(rows, key=self.key, order=self.order)
        self.publisher.write_stage(LOG_RUN, name, merged, publish.PARQUET, count_rows=False)

    def _base(self) -> tuple[dict | None, set[str]]:
        current = self.publisher.current()
        covered = {name for name in current if name.startswith("batch-")}
        return current.get("base"), covered

    def read_all(self) -> DataFrame | None:
        """Every stored version (base and uncompacted batches), or None if empty."""
        base, covered = self._base()
        batches = self.publisher.completed_stages(LOG_RUN)
        parts = [rec for name, rec in sorted(batches.items()) if name not in covered]
        if base is not None:
            parts.insert(0, base)
        return publish.read_together(self.spark, parts) if parts else None

    def read(self) -> DataFrame | None:
        """The current table: newest version per key, live keys only."""
        versions = self.read_all()
        if versions is None:
            return None
        return latest_rows(versions, key=self.key, order=self.order).where(F.col(LIVE)).drop(LIVE)

    def compact(self) -> None:
        """Fold every recorded batch into a new base snapshot."""
        batches = self.publisher.completed_stages(LOG_RUN)
        versions = self.read_all()
        if versions is None:
            return
        snapshot = latest_rows(versions, key=self.key, order=self.order)
        run_id = "base-" + publish.new_run_id()
        rec = self.publisher.write_stage(run_id, "base", snapshot, publish.PARQUET)
        self.publisher.publish(run_id, [rec, *[dict(r, table_name=name) for name, r in sorted(batches.items())]])
