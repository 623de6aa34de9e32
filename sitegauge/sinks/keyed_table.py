"""A versioned Parquet table with exactly-once batch writes, for environments with no table format installed."""

import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitegauge.operators.key_ranges import KeyRanges
from sitegauge.operators.lookup import Lookup, SelectiveLookup
from sitegauge.operators.ordered import last_row_per_key
from sitegauge.sources.tables import create_empty_df
from sitegauge.storage import (
    checkpoint,
    checkpoint_with_metrics,
    list_names,
    write_text,
)

# Compact into a new full snapshot after this many batches to keep reads cheap.
UPSERTS_BEFORE_COMPACTION = 16
APPENDS_BEFORE_COMPACTION = 100

# A Parquet page is the smallest unit that a selective key lookup can read.
ROWS_PER_PAGE = 2_000


class KeyedTable:
    """A table that supports overwrites, upserts by ``keys`` and appends, with monotonically increasing versions.

    Each write goes to a new directory and is committed by an empty marker file of the same name. An interrupted
    write therefore leaves the previous version readable, and replaying a committed version is a no-op. An upsert
    stores only the changed rows. Concurrent writers are not supported.

    Rows are sorted by ``sorted_by`` (the keys by default), so a batch only scans data near its own keys.

    Files are never deleted; :meth:`superseded_paths` lists the paths that a retention policy may expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.sorted_by = list(sorted_by or keys)
        self._replaced: dict[int, DataFrame] = {}

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none. A restarted writer resumes at the next one."""
        return max(map(_version, self._commits()), default=-1)

    def has(self, version: int) -> bool:
        """Return whether ``version`` or a later version has been committed."""
        return self.version() >= version

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with ``df``. Missing columns read as null and are only written if in ``sorted_by``."""
        if not self.has(version):
            missing_cols = {
                field.name: F.lit(None).cast(field.dataType) for field in self.schema
            }
            missing_cols = {
                name: null_col
                for name, null_col in missing_cols.items()
                if name not in df.columns
            }
            columns = [
                name
                for name in self.schema.names
                if name not in missing_cols or name in self.sorted_by
            ]
            self._commit(df.withColumns(missing_cols), version, "full", columns)

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df`` to a table without keys."""
        if self.keys:
            raise ValueError("A table with keys takes upserts, not appends")
        if not self.has(version):
            self._commit(df, version, "batch")

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys. Its keys must be unique and non-null."""
        if not self.keys:
            raise ValueError("A table without keys takes appends, not upserts")
        if not self.has(version):
            self._commit(df, version, "batch")
            self.compact(UPSERTS_BEFORE_COMPACTION)

    def upsert_latest(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        version: int,
        keep_replaced: bool = True,
    ) -> None:
        """Upsert the latest row per key according to ``order_by``, unless the stored row is at least as recent.

        The result does not depend on how rows are batched or how often they are delivered. Rows with a null key are
        ignored. Stored rows with null ``order_by`` columns, such as those from an initial load, rank as oldest.

        ``keep_replaced`` also fetches the replaced rows for :meth:`effect_of`. When false, only the key and
        ``order_by`` columns of stored rows are read, and an initial load without ``order_by`` is skipped entirely.
        """
        if self.has(version):
            return
        latest_df = checkpoint(
            last_row_per_key(
                df.select(*self.schema.names).dropna(subset=self.keys),
                self.keys,
                order_by,
            )
        )
        batches_only = (
            not keep_replaced and order_by[0] not in self._full_copy_columns()
        )
        stored_df = self.rows_with(
            latest_df.select(*self.keys),
            unique=True,
            history=True,
            batches_only=batches_only,
        )
        # Only these rows can supersede another stored row or take precedence over an incoming one.
        may_conflict = F.isnotnull("_version") | F.isnotnull(order_by[0])
        if not keep_replaced:
            stored_df = stored_df.filter(may_conflict).select(
                *self.keys, "_version", *order_by
            )
        stored_df, metrics = checkpoint_with_metrics(
            stored_df, rivals=F.count_if(may_conflict)
        )
        comparison = (
            self._compare(latest_df, stored_df.filter(may_conflict), order_by)
            if metrics["rivals"]
            else None
        )
        self.upsert(
            (
                comparison.join(latest_df, "left").filter("_stays IS NOT TRUE")
                if comparison
                else latest_df
            ),
            version,
        )
        if keep_replaced:
            if comparison:
                stored_df = comparison.join(stored_df, "left").filter(
                    "_stays IS NOT TRUE AND _version <=> _newest"
                )
            self._replaced = {version: stored_df.select(*self.schema.names)}

    def compact(self, min_batches: int = 1) -> None:
        """Write a new full snapshot if at least ``min_batches`` batches were committed since the last one."""
        _, batches = self._live()
        if len(batches) >= min_batches:
            self._commit(self.read(), _version(batches[-1]), "full")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        snapshot, batches = self._live(before)
        if not self.keys or len(snapshot + batches) <= 1:
            return self._scan(snapshot + batches)
        changed_df = (
            self._scan(batches)
            if len(batches) == 1
            else self._newest(self._with_versions(batches))
        )
        if not snapshot:
            return changed_df
        changed_keys = SelectiveLookup(
            self._scan(batches).select(*self.keys), self.keys
        )
        return changed_df.unionByName(
            changed_keys.join(self._scan(snapshot), "left_anti")
        )

    def rows_with(
        self,
        lookup_df: DataFrame,
        before: int | None = None,
        *,
        unique: bool = False,
        history: bool = False,
        batches_only: bool = False,
    ) -> DataFrame:
        """Return the rows of :meth:`read` that match ``lookup_df``, whose columns must be a prefix of ``sorted_by``.

        Only data near the lookup values is scanned, and versions are merged only for matching rows. With
        ``history``, versions are not merged: each row has its batch's ``_version``, or null for snapshot rows.
        Set ``unique`` if ``lookup_df`` is known to have no duplicates, and ``batches_only`` to skip the snapshot.
        """
        snapshot, batches = self._live(before)
        if batches_only:
            snapshot = []
        if not snapshot + batches:
            return self._history([], []) if history else self._scan([])
        key_ranges = KeyRanges(lookup_df, unique)
        if history:
            return key_ranges.pick(self._history(snapshot, batches))
        if not self.keys or len(snapshot + batches) == 1:
            return key_ranges.pick(self._scan(snapshot + batches))
        changed_df = key_ranges.pick(self._with_versions(batches))
        if not snapshot:
            return self._newest(changed_df)
        unchanged_df = Lookup(changed_df.select(*self.keys), self.keys).join(
            key_ranges.pick(self._scan(snapshot)), "left_anti"
        )
        return self._newest(changed_df).unionByName(unchanged_df)

    def effect_of(self, version: int) -> DataFrame:
        """Return an upsert's changelog: written rows with ``sign`` 1 and replaced rows with ``sign`` -1."""
        written_df = self._scan(
            [
                name
                for name in self._commits()
                if _version(name) == version and "-batch-" in name
            ]
        )
        if version in self._replaced:
            replaced_df = self._replaced[version]
        else:
            replaced_df = self.rows_with(written_df.select(*self.keys), before=version)
        return written_df.withColumn("sign", F.lit(1)).unionByName(
            replaced_df.withColumn("sign", F.lit(-1))
        )

    def superseded_paths(self) -> list[str]:
        """List commit markers and directories of old or aborted writes that no read or resumed batch needs."""
        latest_version = self.version()
        retained_commits = set(chain(*self._live(), *self._live(before=latest_version)))
        return [
            f"{directory}/{name}"
            for directory in (f"{self.path}/_commits", self.path)
            for name in list_names(self.spark, directory)
            if name[0].isdigit()
            and name not in retained_commits
            and _version(name) < latest_version
        ]

    def _commits(self) -> list[str]:
        return list_names(self.spark, f"{self.path}/_commits")

    def _live(self, before: int | None = None) -> tuple[list[str], list[str]]:
        """Return the latest snapshot commit, if any, and the batch commits that follow it."""
        snapshot, batches = [], []
        for commit in self._commits():
            if before is None or _version(commit) < before:
                snapshot, batches = (
                    ([commit], [])
                    if "-full-" in commit
                    else (snapshot, [*batches, commit])
                )
        return snapshot, batches

    def _full_copy_columns(self) -> list[str]:
        """Return the columns stored in the latest snapshot, reading only one Parquet footer."""
        snapshot, _ = self._live()
        return (
            self.spark.read.parquet(
                f"{self.path}/{snapshot[0]}", mergeSchema=False
            ).columns
            if snapshot
            else []
        )

    def _scan(self, commits: list[str]) -> DataFrame:
        if not commits:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{commit}" for commit in commits]
        )

    def _with_versions(self, batches: list[str]) -> DataFrame:
        batch_dfs = [
            self._scan([batch]).withColumn("_version", F.lit(_version(batch)))
            for batch in batches
        ]
        return reduce(DataFrame.union, batch_dfs)

    def _history(self, snapshot: list[str], batches: list[str]) -> DataFrame:
        snapshot_df = self._scan(snapshot).withColumn(
            "_version", F.lit(None).cast("int")
        )
        return (
            snapshot_df.union(self._with_versions(batches)) if batches else snapshot_df
        )

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        return last_row_per_key(versioned_df, self.keys, ["_version"]).drop("_version")

    def _compare(
        self, latest_df: DataFrame, history: DataFrame, order_by: Sequence[str]
    ) -> Lookup:
        """Compare incoming and stored rows for each key present in both.

        ``_newest`` is the latest stored version; ``_stays`` is true if that row is at least as recent as the new one.
        """
        current_df = last_row_per_key(
            history.select(*self.keys, "_version", *order_by),
            self.keys,
            ["_version", *order_by],
        )
        new_sort_key, old_sort_key = (
            F.struct(*[f"{side}.{name}" for name in order_by])
            for side in ("new", "old")
        )
        keep_stored = F.isnotnull(f"old.{order_by[0]}") & (old_sort_key >= new_sort_key)
        joined_df = latest_df.alias("new").join(current_df.alias("old"), self.keys)
        return Lookup(
            joined_df.select(
                *self.keys,
                F.col("_version").alias("_newest"),
                keep_stored.alias("_stays"),
            ),
            self.keys,
        )

    def _commit(
        self, df: DataFrame, version: int, kind: str, columns: Sequence[str] = ()
    ) -> None:
        # A version's compacted "full" commit sorts lexicographically after its "batch" commit.
        commit = f"{version:012d}-{kind}-{uuid.uuid4().hex}"
        df = df.select(*(columns or self.schema.names))
        if self.sorted_by:
            if kind == "full":
                # Salt with the input partition ID so that a skewed key can span several range partitions.
                salted_df = df.withColumn("_part", F.spark_partition_id())
                df = salted_df.repartitionByRange(*self.sorted_by, "_part").drop(
                    "_part"
                )
            df = df.sortWithinPartitions(*self.sorted_by)
        df.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(
            f"{self.path}/{commit}"
        )
        write_text(self.spark, f"{self.path}/_commits/{commit}", "")


def _version(commit: str) -> int:
    return int(commit.partition("-")[0])
