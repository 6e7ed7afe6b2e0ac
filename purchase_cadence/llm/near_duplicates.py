"""Near-duplicate document detection using similarity sketches, LSH banding and exact Jaccard verification.

Documents whose sketches match in a band share a bucket. A bucket can hold a third of the corpus, so its pairs are
never enumerated. Instead, texts are compared in tiles of bounded size, and each tile emits only a spanning forest:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each candidate is assigned an anchor: the document with the smallest id hash across its buckets. Documents that
   share an anchor are verified in blocks, each including the anchor. This resolves small groups and connects large
   ones.
3. A bucket is unresolved if it spans multiple blocks and multiple components. Large buckets usually come from
   boilerplate, so documents that share too few shingles with all other components combined are pruned from them.
4. The remaining documents are assigned to new blocks, with separate blocks for large components. Each pair of blocks
   is verified unless it is already known to be connected.

Every pair in a bucket is therefore verified, already connected, or provably below the threshold. The cost is linear
for large groups of exact duplicates, near duplicates and documents that share boilerplate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purchase_cadence.llm.arrays import (
    to_binary_array,
    to_list_array,
    merge_roots,
    row_indices,
)
from purchase_cadence.llm.components import connected_components, with_roots
from purchase_cadence.llm.corpus import (
    Columns,
    map_groups,
    map_text_chunks,
    deduplicate_by_id,
    select_texts,
    exclude_keys,
)
from purchase_cadence.llm.sketches import (
    compute_band_keys,
    compute_similarity_sketches,
    trials_needed,
)
from purchase_cadence.llm.words import (
    SHINGLE_WORDS,
    distinct_per_row,
    exact_shingle_sets,
    shingle_hashes,
)
from purchase_cadence.scaling.joins import join_lookup
from purchase_cadence.scaling.workspace import materialize

MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityOptions:
    """Similarity threshold, LSH and blocking settings for near-duplicate detection.

    Attributes:
        percent: Minimum Jaccard similarity of two shingle sets, compared using integer arithmetic.
        shingle_words: Number of words per shingle, as defined by the `words` module.
        band_rows: Sketch values per band. Higher values give fewer false positives but require more bands.
        miss_probability: Probability that a pair exactly at the threshold shares no band. Sets the number of bands.
        block_documents, block_shingles: Approximate block size limits. They do not affect recall.
    """

    percent: int = 80
    shingle_words: int = SHINGLE_WORDS
    band_rows: int = 6
    miss_probability: float = 1e-6
    block_documents: int = 512
    block_shingles: int = 2**19

    @property
    def bands(self) -> int:
        """The number of bands required to achieve `miss_probability`."""
        return trials_needed(
            (self.percent / 100) ** self.band_rows, self.miss_probability
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityOptions = SimilarityOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept` for each document.

    Null texts and texts without words have no shingles and match nothing. Rows with a null id are dropped, and rows
    that share an id are deduplicated, keeping the smallest text. Very long texts are sketched and compared without
    truncation. Empty input returns no rows, and other columns are ignored.
    """
    texts = deduplicate_by_id(
        select_texts(docs, id_col, text_col).where("doc_id IS NOT NULL"),
        "doc_id",
        "text",
    )
    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    sketches = materialize(
        map_text_chunks(texts, lambda chunk: _sketch(chunk, similarity), schema)
    )
    duplicate_sets = (
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    sketches = join_lookup(sketches, duplicate_sets, ["digest"], "left")
    sketches = sketches.withColumn("original", F.coalesce("original", "doc_id"))

    members = _bucket_members(sketches.where("doc_id = original"))
    anchor = _min_by_hash("leader").alias("anchor")
    max_bucket_size = F.max("size").alias("crowd")
    doc_anchors = members.groupBy("doc_id", "n_shingles").agg(anchor, max_bucket_size)
    candidates = materialize(_assign_blocks(doc_anchors, "anchor", similarity))
    tiles = candidates.select(
        F.col("block").alias("tile"),
        F.explode(F.array("doc_id", "anchor")).alias("doc_id"),
    )
    texts = materialize(
        join_lookup(texts, candidates.select("doc_id"), ["doc_id"], "semi")
    )
    roots = connected_components(_verified_links(tiles, texts, similarity))

    unresolved = _find_unresolved_members(
        members, with_roots(candidates, roots, "doc_id", "component")
    )
    if largest_bucket_size := unresolved.agg(F.max("crowd")).first()[0]:
        if largest_bucket_size > similarity.block_documents:
            unresolved = _prune_large_buckets(unresolved, texts, similarity)
        roots = connected_components(
            _verified_links(
                _build_unresolved_tiles(unresolved, similarity), texts, similarity
            ),
            roots,
        )

    groups = with_roots(
        sketches.select("doc_id", "n_shingles", "original"),
        roots,
        "original",
        "component_id",
    )
    return groups.select(
        "doc_id", "n_shingles", "component_id", F.expr("doc_id = component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityOptions = SimilarityOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Documents without words and rows with a null id are retained. Rows that share an id are deduplicated, keeping one
    with the smallest text.
    """
    groups = find_near_duplicate_groups(
        docs, similarity, id_col=id_col, text_col=text_col
    )
    duplicate_ids = groups.where("NOT kept").select("doc_id")
    return exclude_keys(
        deduplicate_by_id(docs, id_col, text_col),
        F.col(id_col).cast("long"),
        duplicate_ids,
    )


def _sketch(chunk: pa.RecordBatch, similarity: SimilarityOptions) -> Columns:
    shingles, sizes = distinct_per_row(
        *shingle_hashes(chunk["text"], similarity.shingle_words)
    )
    sketches = compute_similarity_sketches(
        shingles, sizes[sizes > 0], similarity.bands * similarity.band_rows
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": sizes,
        "digest": pa.array(
            map(xxhash.xxh3_128_digest, to_binary_array(shingles, sizes).to_pylist())
        ),
        "buckets": to_list_array(
            compute_band_keys(sketches, similarity.band_rows).ravel(),
            (sizes > 0) * similarity.bands,
        ),
    }


def _min_by_hash(ids: str) -> Column:
    return F.min_by(ids, F.xxhash64(ids))


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return `bucket`, `doc_id`, `n_shingles` and the bucket's `leader` and `size`, excluding singleton buckets."""
    entries = sketches.select(
        F.explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    buckets = entries.groupBy("bucket").agg(
        _min_by_hash("doc_id").alias("leader"), F.count("*").alias("size")
    )
    return materialize(join_lookup(entries, buckets.where("size > 1"), ["bucket"]))


def _block_fraction(similarity: SimilarityOptions) -> Column:
    """Return the fraction of a block's capacity that a document uses."""
    return F.greatest(
        F.col("n_shingles") / similarity.block_shingles,
        F.lit(1 / similarity.block_documents),
    )


def _assign_blocks(
    docs: DataFrame, key: str, similarity: SimilarityOptions
) -> DataFrame:
    """Add a `block` column by hash-partitioning the documents of each `key` into as many blocks as they need."""
    block_counts = (
        docs.groupBy(key)
        .agg(F.ceil(F.sum(_block_fraction(similarity))).alias("parts"))
        .where("parts > 1")
    )
    block = F.xxhash64(key, F.pmod(F.hash("doc_id"), "parts"))
    return (
        join_lookup(docs, block_counts, [key], "left")
        .withColumn("block", block)
        .drop("parts")
    )


def _find_unresolved_members(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the members of buckets that may still contain an undetected near-duplicate pair.

    `main` is the component of the bucket's leader, and `crowd` is the size of the largest bucket containing any member.
    """
    members = join_lookup(members.select("bucket", "doc_id"), candidates, ["doc_id"])
    is_unresolved = (F.min("block") != F.max("block")) & (
        F.min("component") != F.max("component")
    )
    main_component = F.min_by("component", F.xxhash64("doc_id"))
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.when(is_unresolved, main_component).alias("main"),
            F.max("crowd").alias("crowd"),
        )
        .dropna()
    )
    return materialize(join_lookup(members.drop("block", "crowd"), buckets, ["bucket"]))


def _prune_large_buckets(
    members: DataFrame, texts: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Remove documents from large buckets if they cannot match a member of another component.

    Uses an upper bound on Jaccard similarity. The intersection can only contain shingles that occur in multiple
    components. The union contains at least the document's full set and the shingles of the other document that are
    exclusive to its component.
    """

    def compute_shingle_sets(chunk: pa.RecordBatch) -> Columns:
        hashes, sizes = distinct_per_row(
            *shingle_hashes(chunk["text"], similarity.shingle_words)
        )
        shingle_lists = to_list_array(hashes.view(np.int64), sizes)
        return {
            "doc_id": chunk["doc_id"],
            "component": chunk["component"],
            "shingle": shingle_lists,
        }

    is_large = F.col("crowd") > similarity.block_documents
    docs = (
        members.where(is_large)
        .select("doc_id", "component")
        .distinct()
        .join(texts, "doc_id")
    )
    shingle_sets = materialize(
        map_text_chunks(
            docs,
            compute_shingle_sets,
            "doc_id long, component long, shingle array<long>",
        )
    )
    shingles = shingle_sets.withColumn("shingle", F.explode("shingle"))
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("is_shared")
    )
    shared_counts = (
        join_lookup(shingles, shingle_flags.where("is_shared"), ["shingle"])
        .groupBy("doc_id")
        .agg(F.count("*").alias("shared"))
    )

    large_bucket_members = join_lookup(
        members.where(is_large), shared_counts, ["doc_id"]
    )
    min_exclusive = large_bucket_members.groupBy("bucket").agg(
        F.min(F.col("n_shingles") - F.col("shared")).alias("least_own")
    )
    can_match = 100 * F.col("shared") >= similarity.percent * (
        F.col("n_shingles") + F.col("least_own")
    )
    candidates = (
        join_lookup(large_bucket_members, min_exclusive, ["bucket"])
        .where(can_match)
        .select(*members.columns)
    )
    return materialize(members.where(~is_large).unionByName(candidates))


def _build_unresolved_tiles(
    members: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Return `tile` and `doc_id` for each pair of blocks with documents from different components in one bucket."""
    docs = members.select("doc_id", "n_shingles", "anchor", "component").distinct()
    large_components = (
        docs.groupBy("component")
        .agg(F.sum(_block_fraction(similarity)).alias("blocks"))
        .where("blocks >= 1")
    )
    blocking_key = F.when(F.col("blocks").isNull(), F.xxhash64("anchor")).otherwise(
        F.col("component")
    )
    keyed_docs = materialize(
        join_lookup(docs, large_components, ["component"], "left").withColumn(
            "home", blocking_key
        )
    )
    blocks = _assign_blocks(keyed_docs, "home", similarity).select("doc_id", "block")

    has_other_component = F.max(F.col("component") != F.col("main")).alias(
        "has_outsider"
    )
    bucket_blocks = (
        join_lookup(members, blocks, ["doc_id"])
        .groupBy("bucket", "block")
        .agg(has_other_component)
    )
    # If two documents are in different components, at least one is outside the main component.
    pairs = (
        bucket_blocks.where("has_outsider")
        .select("bucket", F.col("block").alias("other"))
        .join(bucket_blocks, "bucket")
    )
    tiles = pairs.select(
        F.sort_array(F.array("block", "other")).alias("blocks")
    ).distinct()
    tile_blocks = tiles.select(
        F.xxhash64("blocks").alias("tile"), F.explode("blocks").alias("block")
    )
    return join_lookup(tile_blocks, blocks, ["block"])


def _verified_links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Return edges (`a`, `b`) that form a spanning forest of the similar pairs within each tile."""
    tile_texts = tiles.select("tile", "doc_id").distinct().join(texts, "doc_id")
    return map_groups(
        tile_texts,
        ["tile"],
        lambda tile: _find_spanning_edges(tile, similarity),
        "a long, b long",
    )


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityOptions) -> Columns:
    shingles, sizes = exact_shingle_sets(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    intersections = _intersection_sizes(shingles, sizes)
    is_similar = 100 * intersections >= similarity.percent * (
        sizes[:, None] + sizes - intersections
    )
    ids = tile["doc_id"].to_numpy()
    roots = ids[merge_roots(np.arange(len(ids)), *np.nonzero(is_similar))]
    return {"a": ids[ids != roots], "b": roots[ids != roots]}


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shared shingles (valid off the diagonal)."""
    is_shared = np.bincount(shingles) > 1
    rows = row_indices(sizes)[is_shared[shingles]]
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    n_columns = is_shared.sum()
    step = MATRIX_CELLS // len(sizes)
    for start in range(0, n_columns, step):
        in_slice = (columns >= start) & (columns < start + step)
        incidence = np.zeros((len(sizes), min(step, n_columns - start)), np.float32)
        incidence[rows[in_slice], columns[in_slice] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
