"""Detects benchmark contamination with size-partitioned MinHash containment search and exact verification.

A document contains an item if it includes a given fraction of the item's shingles. MinHash estimates Jaccard
similarity, which only determines containment when both set sizes are known. Following LSH Ensemble (Zhu et al., 2016),
items are therefore partitioned by size, from w up to 2w shingles for each power of two w. For each partition, a
document is split into windows of w shingles. For a single hash function, a contained item's MinHash matches that of
some window with probability at least containment / 2, regardless of document length or where the shingles occur.

Shingles shared by many items, such as a boilerplate prefix, would pair every document that has them with all of those
items. They are excluded from an item's signature, as long as the excluded shingles alone cannot meet the threshold, and
the item moves to a partition with windows small enough to preserve the collision probability. In the smallest partition
each shingle is its own window, and an item keeps enough of its lowest-ranked shingles to rule out false negatives.

Documents are scanned without a shuffle. Only those with a window MinHash that passes a Bloom filter of the item
MinHashes are deduplicated and joined with the items.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_cadence.llm.arrays import (
    to_list_array,
    bounds,
    mix64,
    row_indices,
    row_sums,
    concat_ranges,
)
from purchase_cadence.llm.bloom import build_bloom_filter, probe_bloom_filter
from purchase_cadence.llm.corpus import (
    CHUNK_BYTES,
    Columns,
    map_partitions,
    map_text_chunks,
    select_texts,
    iter_text_chunks,
    text_digest,
    text_or_empty,
    exclude_keys,
)
from purchase_cadence.llm.sketches import trials_needed
from purchase_cadence.llm.words import (
    SHINGLE_WORDS,
    distinct_per_row,
    exact_shingle_sets,
    shingle_hashes,
    split_words_verbatim,
    strip_punctuation,
)
from purchase_cadence.scaling.joins import SizedLookup, join_lookup
from purchase_cadence.scaling.workspace import materialize

# A shingle is considered common if it occurs in at least this many items.
COMMON_SHINGLE_THRESHOLD = 3
# Below this window size, computing MinHashes costs more than checking every shingle.
MIN_WINDOW_SIZE = 8


@dataclass(frozen=True)
class ContainmentOptions:
    """Criteria for matching an item to a document. Case and punctuation are ignored; see `strip_punctuation`.

    Attributes:
        percent: minimum percentage of the item's distinct shingles found in the document, compared as integers.
        shingle_words: words per shingle. A shorter item forms a single shingle, so it must appear in full.
        min_words: an item with fewer words, such as "Yes", only matches a document consisting of exactly those words.
            An item with no words matches nothing.
        miss_probability: maximum false negative rate at the threshold. It is much lower for fully contained items.
    """

    percent: int = 50
    shingle_words: int = SHINGLE_WORDS
    min_words: int = 3
    miss_probability: float = 1e-4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: ContainmentOptions = ContainmentOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated`, `n_items`, sorted `item_ids` and maximum `containment` (0 if clean).

    `benchmark` must have `item_id` and `text` columns. Null or empty texts are clean, as are all texts if the benchmark
    is empty. Long texts are not truncated. Duplicate rows and rows with a null id each produce an output row, and each
    item id is counted once. Empty input produces no rows, and extra columns are ignored.
    """
    texts = select_texts(docs, id_col, text_col)
    matches = (
        _find_benchmark_matches(texts, benchmark, containment)
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_set(F.struct("item_id")))["item_id"].alias(
                "item_ids"
            ),
            F.max("share").alias("share"),
        )
    )
    item_ids = F.coalesce("item_ids", F.array())
    return join_lookup(
        texts.select("doc_id", text_digest("text").alias("digest")),
        matches,
        ["digest"],
        "left",
    ).select(
        "doc_id",
        F.col("share").isNotNull().alias("contaminated"),
        F.size(item_ids).cast("long").alias("n_items"),
        item_ids.alias("item_ids"),
        F.coalesce("share", F.lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: ContainmentOptions = ContainmentOptions(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that contain a benchmark item, keeping all columns. Only the text is checked; null texts are kept."""
    matches = _find_benchmark_matches(
        docs.select(text_or_empty(text_col).alias("text")), benchmark, containment
    )
    return exclude_keys(
        docs, text_digest(text_col), matches.select("digest").distinct()
    )


def _find_benchmark_matches(
    texts: DataFrame, benchmark: DataFrame, containment: ContainmentOptions
) -> DataFrame:
    """Return the text `digest`, `item_id` and containment `share` of each pair that meets the threshold."""
    schema = "item_id long, text string, width long, shingles array<long>"
    distinct_items = select_texts(benchmark, "item_id", "text").distinct()
    shingled = map_partitions(
        distinct_items, partial(_shingle_items, containment=containment), schema
    )
    items = materialize(shingled.withColumn("item", F.monotonically_increasing_id()))
    signatures = materialize(_compute_minhash_signatures(items, containment))
    partitions = [
        tuple(partition)
        for partition in signatures.select("width", "window").distinct().collect()
    ]
    item_minima = SizedLookup.of(
        signatures.select(F.explode("minima").alias("minimum"), "item")
    )
    bloom = texts.sparkSession.sparkContext.broadcast(
        build_bloom_filter(item_minima.table.select("minimum"))
    )

    def prefilter(chunk: pa.RecordBatch) -> Columns:
        return _prefilter_chunk(chunk, partitions, bloom.value, containment)

    candidates = map_text_chunks(
        texts.select("text"), prefilter, "text string, minima array<long>"
    )
    candidates = materialize(
        candidates.withColumn("digest", text_digest("text")).dropDuplicates(["digest"])
    )
    item_texts = SizedLookup.of(items.drop("shingles"))
    pairs = join_lookup(_candidates(candidates, item_minima), item_texts, ["item"])

    # A document may contain the entire benchmark, so bucket its candidate items to bound the group size.
    bucket = F.pmod(F.xxhash64("item"), F.lit(item_texts.n_bytes // CHUNK_BYTES + 1))
    buckets = pairs.groupBy("digest", "width", bucket).agg(
        F.collect_list(F.struct("item_id", "text")).alias("items")
    )
    with_texts = buckets.join(candidates, "digest").select(
        "digest", "width", "text", "items"
    )
    schema = "digest binary, item_id long, share double"
    return map_partitions(
        with_texts, partial(_verify_candidates, containment=containment), schema
    )


def _candidates(suspects: DataFrame, item_minima: SizedLookup) -> DataFrame:
    """Return the distinct pairs of text `digest` and `item` that share a MinHash value."""
    collisions = join_lookup(
        suspects.select("digest", F.explode("minima").alias("minimum")),
        item_minima,
        ["minimum"],
    )
    return collisions.select("digest", "item").distinct()


def _shingle_items(
    batches: Iterator[pa.RecordBatch], containment: ContainmentOptions
) -> Iterator[Columns]:
    """Yield each item's distinct shingles and their `width`, skipping items with no words."""
    for chunk in iter_text_chunks(batches):
        normalized = strip_punctuation(chunk["text"])
        n_words, full_width = (
            split_words_verbatim(normalized)[1],
            containment.shingle_words,
        )
        widths = np.where(
            n_words < containment.min_words, full_width, np.minimum(n_words, full_width)
        )
        for width in np.unique(widths[n_words > 0]).tolist():
            ids, texts = (
                column.filter((widths == width) & (n_words > 0))
                for column in (chunk["doc_id"], normalized)
            )
            shingles, sizes = distinct_per_row(*shingle_hashes(texts, width))
            shingle_sets = to_list_array(shingles.view(np.int64), sizes)
            yield {
                "item_id": ids,
                "text": texts,
                "width": np.full(len(ids), width),
                "shingles": shingle_sets,
            }


def _compute_minhash_signatures(
    items: DataFrame, containment: ContainmentOptions
) -> DataFrame:
    """Return each `item` with its shingle `width`, partition `window` size and MinHash signature (`minima`)."""

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = (
                shingles.values.to_numpy().view(np.uint64)
                for shingles in batch["shingles"]
            )
            windows, minhashes = zip(
                *map(
                    partial(_sign, containment=containment),
                    sets,
                    batch["n_common"].to_pylist(),
                )
            )
            signatures = to_list_array(
                np.concatenate(minhashes), np.array([*map(len, minhashes)])
            )
            yield {
                "item": batch["item"],
                "width": batch["width"],
                "window": np.array(windows),
                "minima": signatures,
            }

    item_shingles = items.select(
        "item", "width", F.explode("shingles").alias("shingle")
    )
    common_shingles = (
        item_shingles.groupBy("shingle")
        .count()
        .where(F.col("count") >= COMMON_SHINGLE_THRESHOLD)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ].alias("shingles")
    by_item = join_lookup(item_shingles, common_shingles, ["shingle"], "left").groupBy(
        "item", "width"
    )
    ranked = by_item.agg(rarest_first, F.count("count").alias("n_common"))
    return map_partitions(
        ranked,
        compute_signatures,
        "item long, width long, window long, minima array<long>",
    )


def _sign(
    rarest_first: np.ndarray, n_common: int, containment: ContainmentOptions
) -> tuple[int, np.ndarray]:
    """Return an item's window size and MinHash signature."""
    size = len(rarest_first)
    min_overlap = -(-containment.percent * size // 100)
    n_excluded = min(n_common, min_overlap - 1)
    # A match contains at least `min_overlap - n_excluded` of the remaining shingles. Every shingle in the union of
    # the remaining shingles and a window is equally likely to have the minimum hash.
    max_window = min(
        200 * (min_overlap - n_excluded) // containment.percent
        - (size - n_excluded)
        + 1,
        size - n_excluded,
    )
    if max_window < MIN_WINDOW_SIZE:
        return 1, rarest_first[: size - min_overlap + 1].view(np.int64)
    window = 2 ** (max_window.bit_length() - 1)
    return window, _compute_minhashes(
        rarest_first[: size - n_excluded], np.zeros(1, np.int64), window, containment
    )


@cache
def _hash_multipliers(window: int, containment: ContainmentOptions) -> np.ndarray:
    """Return the odd multipliers that define the hash functions for the partition of size `window`."""
    n_hashes = trials_needed(containment.percent / 200, containment.miss_probability)
    return mix64(np.arange(n_hashes), seed=window) | np.uint64(1)


def _compute_minhashes(
    shingles: np.ndarray,
    starts: np.ndarray,
    window: int,
    containment: ContainmentOptions,
) -> np.ndarray:
    """Return the MinHash of each segment delimited by `starts`, concatenated over the partition's hash functions."""
    if window == 1:
        return shingles.view(np.int64)
    rows = [
        np.minimum.reduceat(shingles * multiplier, starts)
        for multiplier in _hash_multipliers(window, containment)
    ]
    return np.concatenate(rows).view(np.int64)


def _prefilter_chunk(
    chunk: pa.RecordBatch,
    partitions: Collection[tuple[int, int]],
    bloom: np.ndarray,
    containment: ContainmentOptions,
) -> Columns:
    """Return the texts with window MinHashes that pass the Bloom filter, along with those MinHashes."""
    get_shingles = cache(partial(shingle_hashes, strip_punctuation(chunk["text"])))
    hits = [np.empty((0, 2), np.int64)]
    for width, window in partitions:
        shingles, lengths = get_shingles(width)
        n_windows = -(-lengths // window)
        rows = row_indices(n_windows)
        starts = bounds(lengths)[rows] + window * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        minhashes = _compute_minhashes(shingles, starts, window, containment)
        hit_indices = probe_bloom_filter(bloom, minhashes)
        hits.append(
            np.column_stack(
                [rows.take(hit_indices, mode="wrap"), minhashes[hit_indices]]
            )
        )
    rows, minhashes = np.unique(np.concatenate(hits), axis=0).T
    candidate_rows, n_hits = np.unique(rows, return_counts=True)
    return {
        "text": chunk["text"].take(candidate_rows),
        "minima": to_list_array(minhashes, n_hits),
    }


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], containment: ContainmentOptions
) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        widths = chunk["width"].to_numpy()
        for width in np.unique(widths).tolist():
            yield _find_contained_items(
                chunk.filter(widths == width), width, containment.percent
            )


def _find_contained_items(chunk: pa.RecordBatch, width: int, percent: int) -> Columns:
    items = chunk["items"].flatten()
    rows = row_indices(chunk["items"].value_lengths().to_numpy())
    all_texts = pa.concat_arrays(
        [strip_punctuation(chunk["text"]), items.field("text")]
    )
    shingles, sizes = exact_shingle_sets(all_texts, width)
    row_shingle_keys = (
        np.repeat(np.concatenate([np.arange(len(chunk)), rows]), sizes) << 32 | shingles
    )
    text_keys, item_keys = np.split(row_shingle_keys, [sizes[: len(chunk)].sum()])
    item_sizes = sizes[len(chunk) :]
    nearest_keys = text_keys.take(np.searchsorted(text_keys, item_keys), mode="clip")
    overlap = row_sums(nearest_keys == item_keys, item_sizes)
    is_contained = 100 * overlap >= percent * item_sizes
    return {
        "digest": chunk["digest"].take(rows[is_contained]),
        "item_id": items.field("item_id").filter(is_contained),
        "share": overlap[is_contained] / item_sizes[is_contained],
    }
