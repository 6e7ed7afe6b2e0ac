"""Read text files as lines with their positions, in a single scan and without a shuffle.

A large file is read in several splits, and no task knows how many lines precede its split. Each line therefore gets an
encoded position, `place`: the split index in the high bits and the 1-based line number within the split in the low
bits. Positions order the lines of a file and equal the line numbers in the first split. Line numbers in later splits
require counting the file's lines, so they are computed only on demand.
"""

import math
import re
from collections.abc import Callable, Sequence
from contextlib import suppress
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from purchase_cadence.scaling.workspace import materialize
from purchase_cadence.sources.filesystem import Folder

# Number of bits `monotonically_increasing_id` uses for the row number within a partition.
LINE_BITS = 33
MAX_FIRST_LINE_BYTES = 2**20
# Splits never shrink below this size just to use idle cores. Files up to this size are coalesced, this many per task.
SMALL_FILE_BYTES = 4 * 2**20
SMALL_FILES_PER_TASK = 32
UNSPLIT_BYTES = 2**40
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def get_split_index(position: Column | str) -> Column:
    """Extract the split index from an encoded line position."""
    return F.shiftright(position, LINE_BITS)


class TextFiles:
    """Reads all files under `folder` recursively, or only those listed in `paths`. Empty files yield no lines.

    The constructor reads only the first line of each file, on the executors. `parse_header` converts that line's bytes
    into the file's header. The driver holds three numbers per file (less than Spark's own file listing) and each
    distinct header.

    Attributes:
        heads: the distinct headers, keyed by hash.
        head_keys: the header hash of each file, keyed by the `xxhash64` of the file name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        paths: Sequence[str] | None,
        parse_header: Callable[[Column], Column],
    ) -> None:
        self.spark = spark
        self._reader = _clone_session(spark)
        patterns = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))
            for path in ([folder] if paths is None else paths)
        ]
        self._scan = self._reader.read.schema("value string").text(
            patterns, lineSep="\n", recursiveFileLookup=True
        )
        self._folder = Folder(spark, folder)
        self._name = _relative_path(F.col("_metadata.file_path"), self._folder)

        files, headers = self._read_heads(parse_header)
        self.heads = dict(headers)
        self.head_keys = {name_hash: header_hash for name_hash, header_hash, _ in files}
        self._sizes = [size for _, _, size in files]
        bytes_per_core = sum(self._sizes) // spark.sparkContext.defaultParallelism
        self._split_bytes = min(
            _parse_byte_size(spark.conf.get(MAX_PARTITION_BYTES_KEY)),
            max(bytes_per_core, SMALL_FILE_BYTES),
        )
        self._cut_every(self._split_bytes)

    @property
    def any_is_split(self) -> bool:
        """Whether any file is read in more than one split."""
        return max(self._sizes, default=0) > self._split_bytes

    def lines(self, *, named_once: bool = False) -> DataFrame:
        """Return `file_name` (relative to the folder), `place` and `line_bytes` for each line.

        The lines of a split stay contiguous and in order. Deriving the file name costs more than reading a line, so
        `named_once` populates it only on the first line of each split.
        """
        small_file_threshold = min(SMALL_FILE_BYTES, self._split_bytes)
        is_small = F.col("_metadata.file_size") <= small_file_threshold
        n_small_files = sum(size <= small_file_threshold for size in self._sizes)
        n_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(n_small_files / SMALL_FILES_PER_TASK),
        )
        small_files_df = self._lines(is_small, named_once).coalesce(n_partitions)
        return (
            small_files_df
            if n_small_files == len(self._sizes)
            else self._lines(~is_small, named_once).union(small_files_df)
        )

    def lines_of_split_files(self, *, named_once: bool = False) -> DataFrame:
        """Like `lines`, but only for multi-split files, with one split per partition. Other files are not opened."""
        return self._lines(F.col("_metadata.file_size") > self._split_bytes, named_once)

    def numbered(
        self, df: DataFrame, position_col: str, *, few: bool = False
    ) -> DataFrame:
        """Convert the encoded positions in `position_col` to line numbers. `df` must also have `file_name`.

        This counts the lines of all multi-split files, unless the column is unused downstream. Set `few` for a small
        `df`: it is materialized eagerly, and only the files it references beyond their first split are counted.
        """
        if not self.any_is_split:
            return df
        lines_df = self.lines_of_split_files()
        if few:
            df = materialize(df)
            referenced_files = (
                df.where(get_split_index(position_col) > 0)
                .select("file_name")
                .distinct()
                .collect()
            )
            lines_df = self._lines(
                self._name.isin([name for (name,) in referenced_files])
            )
        file_hash = F.xxhash64("file_name").alias("_file")
        preceding_lines = F.sum("count").over(
            Window.partitionBy("_file").orderBy("_split")
        ) - F.col("count")
        split_counts_df = lines_df.groupBy(
            file_hash, get_split_index("place").alias("_split")
        ).count()
        # Small enough to broadcast: three numbers per scan task.
        offsets_df = F.broadcast(
            split_counts_df.withColumn(
                "_shift", preceding_lines - F.shiftleft("_split", LINE_BITS)
            ).drop("count")
        )
        joined_df = df.join(
            offsets_df,
            [
                F.col("_file") == file_hash,
                F.col("_split") == get_split_index(position_col),
            ],
            "left",
        )
        return joined_df.withColumn(
            position_col, F.col(position_col) + F.coalesce("_shift", F.lit(0))
        ).drop(*offsets_df.columns)

    def _cut_every(self, split_bytes: int) -> None:
        """Configure scans to split files every `split_bytes`, regardless of cluster size, with one task per split."""
        self._reader.conf.set(MAX_PARTITION_BYTES_KEY, split_bytes)
        self._reader.conf.set("spark.sql.files.openCostInBytes", split_bytes)
        self._reader.conf.unset("spark.sql.files.maxPartitionNum")

    def _read_heads(
        self, parse_header: Callable[[Column], Column]
    ) -> tuple[list, list]:
        """Collect per-file metadata and the distinct headers.

        With `limit(1)`, each task stops after its first line, and an `Observation` captures all of those lines.
        """
        self._cut_every(UNSPLIT_BYTES)
        header = parse_header(
            F.substring(F.col("value").cast("binary"), 1, MAX_FIRST_LINE_BYTES)
        ).alias("head")
        first_lines_df = self._scan.select(
            self._name.alias("name"),
            "_metadata.file_size",
            "_metadata.file_block_start",
            header,
        )
        # Spark prunes an empty stage along with its observed metrics, so add a null row in case there are no files.
        first_lines_df = first_lines_df.unionByName(
            self._reader.range(0, 1, 1, 1).drop("id"), allowMissingColumns=True
        )
        metric_exprs = {
            "files": F.struct(F.xxhash64("name"), F.xxhash64("head"), "file_size"),
            "heads": F.struct(F.xxhash64("head"), "head"),
        }
        observation = Observation()
        is_first_split = F.col("file_block_start") == 0
        aggregations = (
            F.collect_set(F.when(is_first_split, expr)).alias(name)
            for name, expr in metric_exprs.items()
        )
        first_lines_df.observe(observation, *aggregations).limit(1).write.format(
            "noop"
        ).mode("append").save()
        metrics = observation.get
        return metrics["files"], metrics["heads"]

    def _lines(self, file_filter: Column, named_once: bool = False) -> DataFrame:
        split_index = F.call_function(
            "div", F.col("_metadata.file_block_start"), F.lit(self._split_bytes)
        )
        position = (
            F.shiftleft(split_index, LINE_BITS)
            + F.monotonically_increasing_id() % 2**LINE_BITS
            + 1
        )
        lines_df = self._scan.where(file_filter).select(
            "_metadata.file_path", position.alias("place"), "value"
        )
        file_name = _relative_path(F.col("file_path"), self._folder)
        if named_once:
            file_name = F.when(F.col("place") % 2**LINE_BITS == 1, file_name)
        columns = (
            file_name.alias("file_name"),
            "place",
            F.col("value").cast("binary").alias("line_bytes"),
        )
        # A union inherits the session of its first DataFrame, so the reader's config applies only to the scan.
        empty_df = self.spark.range(0).limit(0).drop("id")
        return empty_df.unionByName(lines_df.select(*columns), allowMissingColumns=True)


def _clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with a copy of the config, which can be changed without affecting other queries."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        # Spark rejects changes to application-wide configs, which both sessions already share.
        with suppress(AnalysisException):
            cloned_session.conf.set(key, value)
    return cloned_session


def _parse_byte_size(size: str) -> int:
    """Parse a size such as '128m', '1GB' or '5000' into bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def _relative_path(uri: Column, folder: Folder) -> Column:
    """Return a file's path relative to `folder`, or its base name if `folder` is the file itself."""
    depth = urlsplit(folder.uri()).path.rstrip("/").count("/")
    with_host, without_host = (
        F.substring_index(uri, "/", depth + slashes) for slashes in (3, 1)
    )
    prefix = F.when(uri.contains("://"), with_host).otherwise(without_host)
    name = F.when(prefix == uri, F.substring_index(uri, "/", -1)).otherwise(
        F.substr(uri, F.length(prefix) + 2)
    )
    return F.when(
        uri.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    ).otherwise(name)
