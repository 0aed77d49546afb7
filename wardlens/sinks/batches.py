"""Incremental Parquet tables with idempotent writes: each numbered batch is applied exactly once, even if retried."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.operators.joins import Lookup
from wardlens.records import union_all
from wardlens.sinks.versions import Version, VersionedFolder

COMPACTION_INTERVAL = 16


class AppendTable:
    """An append-only table with a Bloom filter on the first column in ``keys``.

    Each batch writes only its own rows. Compaction is tiered: every ``merge_every`` batches are compacted into one
    directory of sorted files, every ``merge_every`` of those are compacted again, and so on. Read and write
    amplification both grow logarithmically with the batch count. ``condense`` may reduce the rows during compaction.

    If ``period`` is set, each directory is partitioned by that SQL expression, and the ``portion`` expression splits
    each partition across tasks. These files are always sorted, so min/max statistics replace the Bloom filter.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] = (),
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
        merge_every: int = COMPACTION_INTERVAL,
        period: str | None = None,
        portion: str = "0",
    ) -> None:
        if merge_every < 2:
            raise ValueError("a merge takes at least two batches")
        self.folder = VersionedFolder(spark, root)
        self.keys = tuple(keys)
        self._condense = condense
        self._merge_every = merge_every
        self._period = period
        self._portion = portion
        self._schema = None

    @property
    def last_batch(self) -> int:
        """The ID of the latest committed batch, or -1 if there is none."""
        return self.folder.last

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch unless it is already committed. Batch IDs must be increasing."""
        self._schema = df.schema
        if batch_id > self.last_batch:
            self._publish(batch_id, batch_id, df)
            self._merge_if_due(batch_id)

    def read(
        self, lookup: Lookup | None = None, versions: Sequence[Version] = ()
    ) -> DataFrame:
        """Read ``versions`` (default: all active), optionally filtered on the key columns present in ``lookup``."""
        df = self._scan(versions or self.folder.live())
        if lookup is None:
            return df
        return lookup.restrict(
            df, [key for key in self.keys if key in lookup.rows.columns]
        )

    def newest_rows(self) -> DataFrame:
        """Return the rows of the latest batch."""
        return self._scan([max(self.folder.published)])

    def touched(self) -> DataFrame:
        """Return the rows, across all batches, whose keys appear in the latest batch."""
        if len(self.folder.published) == 1:
            return self.read()
        return self.read(Lookup.store(self.newest_rows().select(*self.keys).distinct()))

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        reader = self.folder.spark.read.option("recursiveFileLookup", True)
        return (reader.schema(self._schema) if self._schema else reader).parquet(
            *map(self.folder.path, versions)
        )

    def _publish(self, first_batch_id: int, last_batch_id: int, df: DataFrame) -> None:
        writer = df.write
        if self._period:
            with_period_df = df.withColumns(
                {"period": F.expr(self._period), "portion": F.expr(self._portion)}
            )
            rebalanced_df = with_period_df.hint("rebalance", "period", "portion").drop(
                "portion"
            )
            writer = rebalanced_df.sortWithinPartitions(
                "period", *self.keys
            ).write.partitionBy("period")
        elif self.keys:
            writer = writer.option("parquet.bloom.filter.adaptive.enabled", True)
            writer = writer.option(f"parquet.bloom.filter.enabled#{self.keys[0]}", True)
        self.folder.publish(first_batch_id, last_batch_id, writer.parquet)

    def _merge_if_due(self, batch_id: int) -> None:
        batch_span = 1
        while (batch_id + 1) % (batch_span * self._merge_every) == 0:
            batch_span *= self._merge_every
        recent_versions = [
            version
            for version in self.folder.live()
            if version.first > batch_id - batch_span
        ]
        if len(recent_versions) > 1:
            df = self._condense(self._scan(recent_versions)).hint(
                "rebalance", *self.keys[:1]
            )
            self._publish(
                recent_versions[0].first,
                batch_id,
                df.sortWithinPartitions(*self.keys) if self.keys else df,
            )


class KeyedTable:
    """A merge-on-read table with one row per key. Each batch writes only its upserts and deletes."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        merge_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self.changes = AppendTable(spark, root, keys, self._newest, merge_every)

    @property
    def last_batch(self) -> int:
        return self.changes.last_batch

    def upsert(
        self, batch_id: int, df: DataFrame, stale: DataFrame | None = None
    ) -> None:
        """Upsert the rows in ``df`` and delete any keys in ``stale`` that are not also in ``df``."""
        change_dfs = [df.selectExpr("*", "false AS removed")]
        if stale is not None:
            change_dfs.append(stale.selectExpr(*self.changes.keys, "true AS removed"))
        self.changes.append(
            batch_id, union_all(change_dfs).selectExpr("*", f"{batch_id}L AS batch_id")
        )

    def read(self, lookup: Lookup | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by ``lookup``, each with the ``batch_id`` that last wrote it.

        Compacted batches are already deduplicated by key, so only the changes since the largest compaction are
        ranked. As long as those are few, the bulk of the table is not shuffled.
        """
        base_version, *delta_versions = self.changes.folder.live()
        if base_version.first == base_version.last:
            snapshot_df = self._newest(self.changes.read(lookup))
        else:
            snapshot_df = self.changes.read(lookup, [base_version])
            if delta_versions:
                delta_df = self.changes.read(lookup, delta_versions)
                join_cond = [
                    snapshot_df[key].eqNullSafe(delta_df[key])
                    for key in self.changes.keys
                ]
                snapshot_df = union_all(
                    [
                        snapshot_df.join(delta_df, join_cond, "left_anti"),
                        self._newest(delta_df),
                    ]
                )
        return snapshot_df.where("NOT removed").drop("removed")

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        # Within a batch, an upsert takes precedence over a tombstone for the same key.
        window_spec = Window.partitionBy(*self.changes.keys).orderBy(
            F.desc("batch_id"), "removed"
        )
        return (
            changes_df.withColumn("age", F.row_number().over(window_spec))
            .where("age = 1")
            .drop("age")
        )
