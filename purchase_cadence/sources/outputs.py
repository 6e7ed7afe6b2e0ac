"""Publishes a job's outputs to fixed paths, `<folder>/<name>`, where any tool can read them.

A run first stages all its outputs under `_versions/`, so a failed or interrupted run is invisible to readers.
A single rename then commits the run by creating the `_SWAPPING` marker. All old outputs are archived before any
new one is moved in, so outputs of two runs are never mixed, and the marker is removed last. An interrupted swap
is rolled forward by the next run or by `finish_swap`. Until then, `current_path` still resolves every new output.

Replaced outputs are retained under `_versions/`, which Spark, Hive and Arrow ignore. The library never deletes them.
That whole directory can be removed when no job is running and no swap marker exists.
"""

import json
import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from purchase_cadence.sources.filesystem import Folder

log = logging.getLogger(__name__)

VERSIONS_DIR = "_versions"
PUBLISHED_MARKER = "_PUBLISHED"
SWAP_MARKER = "_SWAPPING"


class Outputs:
    """The published outputs under one directory. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def path(self, name: str) -> str:
        """Return the fixed path of an output."""
        return f"{self.folder.path}/{name}"

    def current_path(self, name: str) -> str:
        """Return the path of an output's latest committed version: its fixed path, unless a swap is pending."""
        run_dir, names = self._pending_swap()
        staged_path = f"{run_dir}/drafts/{name}"
        return self.path(
            staged_path if name in names and self.folder.holds(staged_path) else name
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a Parquet output."""
        return self.spark.read.parquet(self.current_path(name))

    @contextmanager
    def replace(self) -> Iterator["Outputs"]:
        """Yield a staging area whose outputs are published when the block exits without an error.

        Raises:
            FileExistsError: if an output path contains data not published by this class. That data is left untouched.
        """
        self.finish_swap()
        run_dir = f"{VERSIONS_DIR}/{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        staging = Outputs(self.spark, self.path(f"{run_dir}/drafts"))
        yield staging
        names = staging.folder.names()
        self._require_own(names)
        for name in names:
            staging.folder.create(f"{name}/{PUBLISHED_MARKER}")
        self.folder.create(
            f"{run_dir}/swap.json",
            json.dumps({"run": run_dir, "names": names}).encode(),
        )
        self.folder.rename(f"{run_dir}/swap.json", SWAP_MARKER)
        self.finish_swap()

    def finish_swap(self) -> list[str]:
        """Move a committed run's outputs to their fixed paths and return their names. Safe to interrupt and retry."""
        run_dir, names = self._pending_swap()
        if not run_dir:
            return []
        pending_names = [
            name for name in names if self.folder.holds(f"{run_dir}/drafts/{name}")
        ]
        self._require_own(pending_names)
        for name in filter(self.folder.holds, pending_names):
            self.folder.rename(name, f"{run_dir}/replaced/{name}")
        for name in pending_names:
            self.folder.rename(f"{run_dir}/drafts/{name}", name)
            log.info("Published %s", self.path(name))
        self.folder.rename(SWAP_MARKER, f"{run_dir}/swap.json")
        return names

    def _require_own(self, names: list[str]) -> None:
        """Raise `FileExistsError` if any of these output paths exists without a `_PUBLISHED` marker."""
        for name in filter(self.folder.holds, names):
            if not self.folder.holds(f"{name}/{PUBLISHED_MARKER}"):
                raise FileExistsError(
                    f"{self.path(name)} is in the way, and is no earlier result."
                )

    def _pending_swap(self) -> tuple[str | None, list[str]]:
        manifest = (
            json.loads(self.folder.read(SWAP_MARKER))
            if self.folder.holds(SWAP_MARKER)
            else {}
        )
        return manifest.get("run"), manifest.get("names", [])


def publish(spark: SparkSession, path: str, **tables: DataFrame) -> Outputs:
    """Publish `tables` as Parquet under `path`, replacing any outputs with the same names."""
    outputs = Outputs(spark, path)
    with outputs.replace() as staging:
        for name, df in tables.items():
            df.write.parquet(staging.path(name))
    return outputs
