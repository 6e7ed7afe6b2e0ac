"""Parquet tables updated in numbered batches, each of which is committed atomically.

A batch writes to a new subdirectory, then adds a numbered commit file that lists the active directories.
Uncommitted data is ignored, so an interrupted job can simply be rerun. Nothing is ever deleted or overwritten.

Large tables are partitioned by hash or by week. A batch reads and writes only the partitions it affects, and a
partition that accumulates many delta directories is compacted into one.
"""

import copy
import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_cadence.scaling.joins import join_lookup
from purchase_cadence.scaling.limits import get_store_buckets
from purchase_cadence.sources.filesystem import Folder

log = logging.getLogger(__name__)

COMMIT_FILE = "_commits/{:010d}.json"
CHANGE_COL = "_change"
BATCH_COL = "_batch"
PARTITION_COL = "part"
SIGN_COL = "_sign"
# A partition with more delta directories than this is compacted to keep reads cheap.
MAX_DELTAS = 32

# Maps the store's hash bucket count to a partition expression. A key must always map to the same partition.
Partitioner = Callable[[int], Column]


def partition_by_hash(*columns: str) -> Partitioner:
    """Return a hash partitioner, for tables that batches access by key."""
    return lambda n_buckets: F.pmod(
        F.xxhash64(*(F.col(name).cast("string") for name in columns)), F.lit(n_buckets)
    )


def partition_by_week(time_col: str) -> Partitioner:
    """Return a weekly partitioner, for tables that batches access by time."""
    return lambda _: _truncate_to_period(time_col, "week")


def partition_by_hash_and_quarter(time_col: str, *columns: str) -> Partitioner:
    """Return a quarter and hash partitioner, for batches that access recent rows of many keys but old rows of few."""
    return lambda n_buckets: F.concat_ws(
        "_",
        _truncate_to_period(time_col, "quarter"),
        partition_by_hash(*columns)(n_buckets),
    )


def _truncate_to_period(time_col: str, unit: str) -> Column:
    return F.coalesce(
        F.trunc(F.col(time_col).cast("date"), unit).cast("string"), F.lit("undated")
    )


@dataclass
class Commit:
    """The state of a store after its `number`-th batch.

    Attributes:
        buckets: the number of buckets used by `partition_by_hash`; fixed by the first batch.
        batch_runs: the committed batch ids, as inclusive `[first, last]` ranges.
        folders: the data directories per table and partition, oldest first.
        schemas: the DDL schema of each table.
        facts: small metadata values that the job persists between batches.
    """

    number: int
    buckets: int
    batch_runs: list[list[int]] = field(default_factory=list)
    folders: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    facts: dict[str, str] = field(default_factory=dict)


class Store:
    """A job's tables under one directory. `layout` maps partitioned tables to partitioners. One writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Mapping[str, Partitioner] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = layout or {}
        self._known = Commit(0, get_store_buckets(spark))
        self._is_pinned = False

    def latest(self) -> Commit:
        """Return the latest commit, found by exponential search to avoid a directory listing."""
        commit_number, step = self._known.number, 1
        while step and not self._is_pinned:
            if self.folder.holds(COMMIT_FILE.format(commit_number + step)):
                commit_number = commit_number + step
                step = 2 * step
            else:
                step //= 2
        if commit_number > self._known.number:
            self._known = Commit(
                **json.loads(self.folder.read(COMMIT_FILE.format(commit_number)))
            )
        return self._known

    def snapshot(self, commit: Commit | None = None) -> Self:
        """Return a view pinned to `commit` (by default the latest), for consistent reads across tables."""
        view = copy.copy(self)
        view._known, view._is_pinned = commit or self.latest(), True
        return view

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(
            first_id <= batch_id <= last_id
            for first_id, last_id in self.latest().batch_runs
        )

    def batch_ids(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return [
            batch_id
            for first_id, last_id in self.latest().batch_runs
            for batch_id in range(first_id, last_id + 1)
        ]

    @contextmanager
    def batch(self, batch_id: int | None = None) -> Iterator["Batch"]:
        """Open a batch, by default the next one, and commit it when the block exits without an error."""
        commit = copy.deepcopy(self.latest())
        last_id = commit.batch_runs[-1][1] if commit.batch_runs else -1
        batch_id = last_id + 1 if batch_id is None else batch_id
        if batch_id <= last_id:
            raise ValueError(
                f"Batch {batch_id} cannot follow batch {last_id} in {self.folder.path}."
            )
        first_id = (
            commit.batch_runs.pop()[0]
            if commit.batch_runs and batch_id == last_id + 1
            else batch_id
        )
        commit.batch_runs.append([first_id, batch_id])
        commit.number += 1

        batch = Batch(self, batch_id, commit)
        yield batch
        self.folder.create(
            f"{batch.name}/commit.json", json.dumps(asdict(commit)).encode()
        )
        self.folder.rename(
            f"{batch.name}/commit.json", COMMIT_FILE.format(commit.number)
        )
        log.info("Committed %s/%s", self.folder.path, batch.name)

    def parts_of(self, table: str, rows: DataFrame) -> list[str]:
        """Return the partitions of `table` that `rows` belong to. The bucket or week count bounds the result size."""
        partition_expr = self.layout[table](self.latest().buckets).cast("string")
        return [name for (name,) in rows.select(partition_expr).distinct().collect()]

    def read(
        self,
        table: str,
        key: Sequence[str] = (),
        like: DataFrame | None = None,
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the committed state of `table`, or only the partitions in `parts`. Pass `key` for an upserted table.

        If the table has not been written yet, return an empty DataFrame with the schema of `like`, or raise if `like`
        is not given. Only updates and deletes add merge-on-read cost: they supersede earlier rows with the same key.
        """
        commit = self.latest()
        if table not in commit.schemas:
            if like is None:
                raise FileNotFoundError(
                    f"No table {table!r} has been committed in {self.folder.path}."
                )
            return like.limit(0)
        partition_dirs = [
            dirs
            for partition, dirs in commit.folders[table].items()
            if parts is None or partition in parts
        ]
        df = self.load(
            commit.schemas[table],
            [data_dir for dirs in partition_dirs for data_dir in dirs],
        )
        if not key:
            return df
        current_df = df.where(F.col(CHANGE_COL) != "delete")
        if any(len(dirs) > 1 for dirs in partition_dirs):
            latest_changes_df = (
                df.where(F.col(CHANGE_COL) != "insert")
                .groupBy(*key)
                .agg(F.max(BATCH_COL).alias("_struck_in"))
            )
            is_current = F.col("_struck_in").isNull() | (
                F.col(BATCH_COL) >= F.col("_struck_in")
            )
            current_df = join_lookup(current_df, latest_changes_df, key, "left").where(
                is_current
            )
        return current_df.drop(CHANGE_COL, BATCH_COL, "_struck_in")

    def load(self, schema: str, data_dirs: Sequence[str]) -> DataFrame:
        """Read the raw rows in the given store directories, without applying updates or deletes."""
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder.path}/{data_dir}" for data_dir in data_dirs)
        )

    def superseded_paths(self) -> list[str]:
        """List batch directories unused by the latest commit, for a retention job to remove while no batch runs."""
        active_dirs = (
            data_dir
            for partitions in self.latest().folders.values()
            for dirs in partitions.values()
            for data_dir in dirs
        )
        active_batch_dirs = {data_dir.partition("/")[0] for data_dir in active_dirs}
        batch_dirs = [name for name in self.folder.names() if name.startswith("batch-")]
        return [
            f"{self.folder.path}/{name}"
            for name in batch_dirs
            if name not in active_batch_dirs
        ]


class Batch:
    """The writes of one batch, at most one per table. They are invisible to readers until the batch is committed."""

    def __init__(self, store: Store, batch_id: int, commit: Commit) -> None:
        self.store = store
        self.id = batch_id
        self.name = f"batch-{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        self.facts = commit.facts
        self._commit = commit

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace the contents of an unkeyed table with `rows`, and return the written rows."""
        self._commit.folders.pop(table, None)
        return self.append(table, rows)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append `rows` to an unkeyed table and return the written rows. New trailing columns extend the schema."""
        return self._add(table, rows, key=())

    def upsert(self, table: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert or replace rows by `key`.

        An optional `CHANGE_COL` gives the change type: 'delete' removes the key's existing row, and 'insert' asserts
        that there is no row left to replace, which makes the table cheaper to read. The default is 'update'.
        """
        if CHANGE_COL not in rows.columns:
            rows = rows.withColumn(
                CHANGE_COL,
                F.lit("update" if table in self._commit.schemas else "insert"),
            )
        self._add(table, rows.withColumn(BATCH_COL, F.lit(self.id).cast("long")), key)

    def _add(self, table: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        schema = ", ".join(
            f"`{name.replace('`', '``')}` {dtype}" for name, dtype in rows.dtypes
        )
        partition_dirs = self._commit.folders.setdefault(table, {})
        if not partition_dirs or schema.startswith(self._commit.schemas[table]):
            self._commit.schemas[table] = schema
        written_dirs = self._write(table, rows, f"{self.name}/{table}")
        for partition, data_dir in written_dirs.items():
            partition_dirs.setdefault(partition, []).append(data_dir)

        if partitions_to_compact := [
            partition
            for partition in written_dirs
            if len(partition_dirs[partition]) > MAX_DELTAS
        ]:
            compacted_df = self.store.snapshot(self._commit).read(
                table, key, parts=partitions_to_compact
            )
            if key:
                compacted_df = compacted_df.withColumns(
                    {
                        CHANGE_COL: F.lit("insert"),
                        BATCH_COL: F.lit(self.id).cast("long"),
                    }
                )
            compacted_dirs = self._write(
                table, compacted_df, f"{self.name}/{table}.merged"
            )
            partition_dirs.update(
                {
                    partition: (
                        [compacted_dirs[partition]]
                        if partition in compacted_dirs
                        else []
                    )
                    for partition in partitions_to_compact
                }
            )
        return self.store.load(schema, list(written_dirs.values()))

    def _write(self, table: str, rows: DataFrame, output_dir: str) -> dict[str, str]:
        """Write `rows` and return the directory of each partition written."""
        root = self.store.folder
        if table not in self.store.layout:
            rows.write.parquet(f"{root.path}/{output_dir}")
            return {"all": output_dir}
        # Rebalancing writes a small partition as one file, and splits a skewed one across many tasks.
        partitioned_df = rows.withColumn(
            PARTITION_COL, self.store.layout[table](self._commit.buckets)
        ).hint("rebalance", PARTITION_COL)
        partitioned_df.write.partitionBy(PARTITION_COL).parquet(
            f"{root.path}/{output_dir}"
        )
        dir_names = [
            name
            for name in root.names(output_dir)
            if name.startswith(f"{PARTITION_COL}=")
        ]
        return {
            name.removeprefix(f"{PARTITION_COL}="): f"{output_dir}/{name}"
            for name in dir_names
        }


def union_signed_versions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Union two versions of a set of rows, with `SIGN_COL` set to -1 for the old version and 1 for the new."""
    return before_df.withColumn(SIGN_COL, F.lit(-1)).unionByName(
        after_df.withColumn(SIGN_COL, F.lit(1))
    )


def compute_net_changes(signed_df: DataFrame) -> DataFrame:
    """Return the net deletes and inserts that turn the old version in `signed_df` into the new one."""
    return (
        signed_df.groupBy(*signed_df.drop(SIGN_COL).columns)
        .agg(F.sum(SIGN_COL).alias(SIGN_COL))
        .where(F.col(SIGN_COL) != 0)
        .withColumn(
            CHANGE_COL, F.when(F.col(SIGN_COL) < 0, "delete").otherwise("insert")
        )
        .drop(SIGN_COL)
    )
