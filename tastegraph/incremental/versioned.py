"""A versioned Parquet table updated by atomic commits of named batches."""

import math
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, max_by
from pyspark.sql.types import StructType

from tastegraph.functions.numbers import hash_bucket
from tastegraph.operators.joins import lookup_join
from tastegraph.session import task_rows
from tastegraph.sources import folders
from tastegraph.sources.scratch import Stored, ensure_materialized

# Fan-in for tiered compaction: this many batches are merged into one directory, this many of those into another, and
# so on. Reads then scan few directories, and each row is rewritten only a logarithmic number of times.
FOLD_EVERY = 16

# Target bucket size as a fraction of the rows per task, so larger versions have more buckets.
BUCKET_SHARE = 1 / 16

EXPIRED_MARKER = "_EXPIRED"


class _Version(NamedTuple):
    """A committed version directory. Supersedes all earlier versions numbered ``first`` or higher."""

    folder: str
    number: int
    first: int
    batch: str
    buckets: int


def _get_live_versions(versions: list[_Version]) -> list[_Version]:
    live: list[_Version] = []
    for version in reversed(versions):
        if not live or version.number < live[-1].first:
            live.append(version)
    return live[::-1]


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], fold: Mapping[str, Column]
) -> DataFrame:
    """Group by ``key`` and return one column for each named aggregate in ``fold``."""
    return rows.groupBy(*key).agg(
        *(agg_expr.alias(name) for name, agg_expr in fold.items())
    )


class VersionedTable:
    """A merge-on-read table: each batch writes its rows to a numbered directory, and reads merge rows by key.

    A version becomes visible once Spark marks its write complete, so an interrupted write leaves the previous version
    readable. Commits are idempotent by batch name and require no renames. Assumes a single writer.

    Without ``key`` the table is append-only. With it, batches are upserted and the latest row per key wins, unless
    ``fold`` provides an associative aggregate for each non-key column. A batch must have at most one row per key. Rows
    matching ``deleted`` are tombstones that delete their key.

    ``bucket_by`` is the lookup column. Large versions are partitioned by its hash, so lookups scan only the matching
    buckets. With ``expire``, this instance deletes the data files of versions it wrote once they are superseded. Their
    batches remain listed as committed but can no longer be read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        fold: Mapping[str, Column] | None = None,
        deleted: Column | None = None,
        bucket_by: str | None = None,
        expire: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.fold = fold
        self.deleted = deleted
        self.bucket_by, self.expire = bucket_by, expire
        self._complete: dict[str, _Version] = {}
        self._own: set[_Version] = set()

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [version.batch for version in self._versions() if version.batch]

    def commit(
        self, batch: str, rows: DataFrame | Stored, replace: bool = False
    ) -> bool:
        """Commit a batch, overwriting the table if ``replace`` is set. Return False if it was already committed."""
        if not batch:
            raise ValueError("a batch needs a name")
        versions = self._versions()
        if any(version.batch == batch for version in versions):
            return False
        versions.append(self._write(rows, versions, 0 if replace else None, batch))
        batch_versions = [version for version in versions if version.batch]
        span = 1
        while len(batch_versions) % (span * FOLD_EVERY) == 0:
            span *= FOLD_EVERY
        self._compact(versions, batch_versions[-span].number)
        return True

    def compact(self) -> None:
        """Compact all live versions into one, so later reads need no merge."""
        self._compact(self._versions(), 0)

    def read(
        self, only: DataFrame | Stored | None = None, before: str | None = None
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot just ``before`` the given batch.

        ``only`` holds distinct values of a subset of the key columns. Rows are filtered to those values before merging.
        """
        versions = self._versions()
        if before is not None:
            versions = self._unexpired(
                _get_live_versions(
                    versions[: [version.batch for version in versions].index(before)]
                )
            )
        rows = self._fold(_get_live_versions(versions), only)
        return rows if self.deleted is None else rows.filter(~self.deleted)

    def read_batch(self, batch: str) -> DataFrame:
        """Return the rows written by a single batch."""
        return self._scan(
            self._unexpired(
                [version for version in self._versions() if version.batch == batch]
            )
        )

    def _versions(self) -> list[_Version]:
        for name in folders.list_dir(self.spark, self.path):
            if name not in self._complete and folders.is_write_complete(
                self.spark, folder := f"{self.path}/{name}"
            ):
                number, first, attempt, batch = name.split("-", 3)
                num_buckets = int(attempt.partition("x")[2] or 1)
                self._complete[name] = _Version(
                    folder, int(number), int(first), unquote(batch), num_buckets
                )
        return sorted(self._complete.values())

    def _unexpired(self, versions: list[_Version]) -> list[_Version]:
        for version in versions:
            if folders.exists(self.spark, f"{version.folder}/{EXPIRED_MARKER}"):
                raise FileNotFoundError(f"{version.folder} has expired")
        return versions

    def _write(
        self,
        rows: DataFrame | Stored,
        versions: list[_Version],
        first: int | None,
        batch: str = "",
    ) -> _Version:
        number = versions[-1].number + 1 if versions else 0
        first = number if first is None else first
        typed = rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        num_buckets = 1
        if self.bucket_by:
            typed = ensure_materialized(typed)
            num_buckets = 2 ** math.ceil(
                math.log2(max(1, typed.rows / (BUCKET_SHARE * task_rows(self.spark))))
            )
        df = typed.frame if isinstance(typed, Stored) else typed
        writer = df.write
        if num_buckets > 1:
            bucketed = df.withColumn("bucket", hash_bucket(num_buckets, self.bucket_by))
            writer = bucketed.hint("rebalance", "bucket").write.partitionBy("bucket")
        # The random ID gives each retry its own directory.
        folder = f"{self.path}/{number:09d}-{first:09d}-{uuid.uuid4().hex[:8]}x{num_buckets}-{quote(batch, safe='')}"
        writer.mode("errorifexists").parquet(folder)
        self._own.add(version := _Version(folder, number, first, batch, num_buckets))
        return version

    def _compact(self, versions: list[_Version], min_version: int) -> None:
        to_compact = [
            version
            for version in _get_live_versions(versions)
            if version.number >= min_version
        ]
        if len(to_compact) > 1:
            versions = [
                *versions,
                self._write(self._fold(to_compact), versions, to_compact[0].first),
            ]
        for version in (
            self._own.difference(_get_live_versions(versions)) if self.expire else ()
        ):
            self._remove_rows(version)

    def _remove_rows(self, version: _Version) -> None:
        fs, marker_path = folders.get_fs_and_path(
            self.spark, f"{version.folder}/{EXPIRED_MARKER}"
        )
        fs.createNewFile(marker_path)
        for name in folders.list_dir(self.spark, version.folder):
            if name.startswith(("part-", "bucket=")):
                fs.delete(
                    folders.get_fs_and_path(self.spark, f"{version.folder}/{name}")[1],
                    True,
                )
        self._own.remove(version)

    def _scan(
        self, versions: list[_Version], bucket_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Scan the given versions, optionally pruning to ``bucket_ids``.

        Bucket counts are powers of two, so IDs computed for the largest count map to any smaller count by modulo.
        """
        paths = []
        for version in versions:
            if bucket_ids is None or version.buckets == 1:
                paths.append(version.folder)
            else:
                requested_partitions = {
                    f"bucket={bucket_id % version.buckets}" for bucket_id in bucket_ids
                }
                existing_partitions = requested_partitions.intersection(
                    folders.list_dir(self.spark, version.folder)
                )
                paths += [
                    f"{version.folder}/{name}" for name in sorted(existing_partitions)
                ]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _fold(
        self, versions: list[_Version], only: DataFrame | Stored | None = None
    ) -> DataFrame:
        only = ensure_materialized(only) if only is not None and versions else None
        bucket_ids, range_filter = None, lit(True)
        if only and self.bucket_by in only.frame.columns:
            key_col = col(self.bucket_by).cast(self.schema[self.bucket_by].dataType)
            bucket_id = hash_bucket(
                max(version.buckets for version in versions), key_col
            )
            bucket_ids, *bounds = only.frame.agg(
                collect_set(bucket_id), F.min(key_col), F.max(key_col)
            ).first()
            range_filter = key_col.between(*bounds)
        needs_merge = bool(self.key) and len(versions) > 1
        if needs_merge and not self.fold:
            version_dfs = (
                self._scan([v], bucket_ids).withColumn("_number", lit(v.number))
                for v in versions
            )
            rows = reduce(DataFrame.union, version_dfs)
        else:
            rows = self._scan(versions, bucket_ids)
        if only:
            rows = lookup_join(
                rows.filter(range_filter), only, only.frame.columns, "left_semi"
            )
        if needs_merge:
            latest_aggs = {
                name: max_by(name, "_number")
                for name in self.schema.names
                if name not in self.key
            }
            rows = aggregate_by_key(rows, self.key, self.fold or latest_aggs)
        return rows.select(*self.schema.names)


def filter_new_keys(
    rows: DataFrame, table: VersionedTable, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``key`` is not yet in the table, scanning only the matching buckets."""
    incoming = ensure_materialized(rows)
    existing = table.read(only=incoming.derive(incoming.frame.select(*key).distinct()))
    return incoming.frame.join(existing.select(*key), list(key), "left_anti")


def get_pending_batches(
    upstream: VersionedTable, downstream: VersionedTable
) -> list[str]:
    """Return the batches committed to ``upstream`` but not yet to the incrementally derived ``downstream`` table."""
    processed = set(downstream.batches())
    return [batch for batch in upstream.batches() if batch not in processed]
