"""Shared helpers for document DataFrames: column selection, chunked processing, sampling and filtering."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import require_columns
from purchase_cadence.llm.arrays import slice_by_weight
from purchase_cadence.scaling.joins import SizedLookup, join_lookup
from purchase_cadence.scaling.shipping import ship_package

CHUNK_BYTES = 2 * 2**20
# Per-row overhead added to the text size, which caps the row count in chunks of short texts.
ROW_BYTES = 512
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 6 * 2**20

Columns = Mapping[str, np.ndarray | pa.Array]


def select_texts(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select `doc_id`, `text` (empty if null) and `extra_cols`. Other columns are dropped to avoid name collisions."""
    require_columns(docs, [id_col, text_col])
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
        *extra_cols
    )


def text_or_empty(text_col: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def text_digest(text_col: str) -> Column:
    """Return the SHA-1 digest of the text, for matching exact duplicates. Null is hashed as an empty string."""
    return F.unhex(F.sha1(text_or_empty(text_col)))


def in_fold(id_col: str, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo `n_folds`, equals `fold`. False for a null id."""
    return (F.crc32(F.col(id_col).cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def deduplicate_by_id(rows: DataFrame, id_col: str, *order_cols: str) -> DataFrame:
    """Keep the first row for each id, ordered by `order_cols`. Rows with a null id are all kept.

    Only the id column is scanned to find duplicates, and only rows with duplicate ids are shuffled.
    """
    keyed_df = _to_keyed_rows(rows, F.col(id_col))
    duplicate_ids = SizedLookup.of(
        keyed_df.where("key IS NOT NULL")
        .groupBy("key")
        .count()
        .where("count > 1")
        .select("key")
    )
    if not duplicate_ids.n_rows:
        return rows
    first_row = F.min_by(
        "row", F.struct(*(F.col("row")[name] for name in order_cols))
    ).alias("row")
    deduplicated_df = (
        join_lookup(keyed_df, duplicate_ids, ["key"], "semi")
        .groupBy("key")
        .agg(first_row)
    )
    return (
        join_lookup(keyed_df, duplicate_ids, ["key"], "anti")
        .unionByName(deduplicated_df)
        .select("row.*")
    )


def exclude_keys(rows: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `rows` on `key` against the single-column `excluded_df`, preserving all columns regardless of name."""
    return join_lookup(
        _to_keyed_rows(rows, key), excluded_df.toDF("key"), ["key"], "anti"
    ).select("row.*")


def bounded_sample(rows: DataFrame, key: str, n_rows: int, limit: int) -> DataFrame:
    """Deterministically sample at most `limit` of the `n_rows` rows by hashing `key`. Keep all if within the limit."""
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(max(n_rows, 1)))
    return rows.where(hash_bucket < limit).orderBy(hash_bucket, key).limit(limit)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `chunk_bytes` of `text` each, to bound task memory. Texts are never split."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES, chunk_bytes
        ):
            yield batch[row_slice]
    # Python workers are reused, so release Arrow's pooled memory to make it available to NumPy in the next task.
    pa.default_memory_pool().release_unused()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless it is already configured.

    Several copies of a batch are in memory during transfer to Python, and by default it holds up to 10,000 documents.
    """
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `function` to the Arrow batches of each partition. It must yield columns in `schema` order."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: (pa.record_batch(columns) for columns in function(batches)),
        schema,
    )


def map_text_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `function` to each chunk from `iter_text_chunks`, without a shuffle."""
    return map_partitions(
        rows,
        lambda batches: map(function, iter_text_chunks(batches, chunk_bytes)),
        schema,
    )


def map_groups(
    rows: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `function` to each group. Each group is loaded into memory, so the grouping keys must bound its size."""
    prepare_workers(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(function(group)), schema
    )


def _to_keyed_rows(rows: DataFrame, key: Column) -> DataFrame:
    return rows.select(key.alias("key"), F.struct("*").alias("row"))
