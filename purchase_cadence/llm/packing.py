"""Packs documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Packing is hierarchical. Pieces are hash-partitioned into groups of bounded size, and each group is packed using
best-fit decreasing. Nearly full bins are final. Underfull bins become the items of the next level, where they are
repartitioned into fewer groups, until no two of them fit in one bin. Only sizes and ids are shuffled between levels,
never tokens.
"""

import itertools
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import require_columns
from purchase_cadence.llm.arrays import to_binary_array, row_indices, concat_ranges
from purchase_cadence.llm.corpus import (
    Columns,
    map_groups,
    map_text_chunks,
    select_texts,
)
from purchase_cadence.llm.tokenizing import ENCODING_CHUNK_BYTES, broadcast_encoder
from purchase_cadence.scaling.joins import join_lookup
from purchase_cadence.scaling.workspace import materialize


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split into pieces of `capacity` tokens; the first may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`, encoded as
    little-endian unsigned 32-bit integers. A null or empty text yields only `end_id`. Every row is treated as a
    document, including duplicates and rows with a null id. Empty input returns no rows, and other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        token_ids, token_counts = encoder().encode(chunk["text"], end_id)
        n_pieces = -(-token_counts // capacity)
        doc_index = row_indices(n_pieces)
        piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        stop = token_counts[doc_index] - capacity * (
            n_pieces[doc_index] - 1 - piece_index
        )
        start = np.maximum(stop - capacity, 0)
        return {
            "doc_id": chunk["doc_id"].take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids": to_binary_array(token_ids, stop - start),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_chunks(
        select_texts(docs, id_col, text_col),
        tokenize_chunk,
        schema,
        ENCODING_CHUNK_BYTES,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    full_share: float = 0.99,
    group_items: int = 100_000,
) -> DataFrame:
    """Add `sequence_id` and `offset` (the position in the sequence) to a DataFrame with `doc_id` and `length`.

    Sequences hold at most `capacity` tokens, without gaps. Existing `sequence_id` and `offset` columns are overwritten,
    and all others are preserved. Every row is packed, including duplicates and rows with a null id. Within a group,
    ties on length are broken by `doc_id`. Empty input returns no rows.

    Args:
        full_share: Fill ratio at which a bin is final and skips the remaining levels.
        group_items: Approximate number of items that one task packs at a time.

    Raises:
        ValueError: If a length is null or not between 1 and `capacity`.
    """
    require_columns(pieces, ["doc_id", "length"])
    item_cols = F.monotonically_increasing_id().alias("item"), F.col("length").cast(
        "long"
    ).alias("size")
    items = materialize(
        pieces.select(
            *item_cols, F.col("doc_id").cast("long"), F.struct("*").alias("row")
        )
    )
    short_items = items.where(F.col("size") < capacity)
    n_rows, n_valid, n_short = items.agg(
        F.count("*"),
        F.count_if(F.col("size").between(1, capacity)),
        F.count_if(F.col("size") < capacity),
    ).first()
    if n_valid != n_rows:
        raise ValueError(
            f"{n_rows - n_valid} pieces do not have a length from 1 to {capacity}."
        )

    assignments = _pack_levels(
        short_items.drop("row"), n_short, capacity, full_share, group_items
    )
    full_items = items.where(F.col("size") == capacity).withColumns(
        {"bin": F.col("item"), "offset": F.lit(0).cast("long")}
    )
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.col("bin"))
        .withField("offset", F.col("offset"))
    )
    return (
        join_lookup(short_items, assignments, ["item"])
        .unionByName(full_items)
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with `sequence_id`, `ids`, `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    ).alias("ids")
    metadata_cols = F.col("pieces.doc_id").alias("doc_ids"), F.col(
        "pieces.length"
    ).alias("lengths")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", token_ids, *metadata_cols)
    )


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the fullest bin that can hold it.

    Returns each item's bin id and offset. A bin's id is the index of its first item.
    """
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = 0  # Bit r is set if some bin has exactly r tokens of free space.
    bins, offsets = [], []
    for item, size in enumerate(sizes):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bins, offsets


def _pack_levels(
    items: DataFrame, n_items: int, capacity: int, full_share: float, group_items: int
) -> DataFrame:
    """Pack items level by level and return the final `bin` and `offset` of each `item`."""
    levels, n_small, smallest_bins = [], n_items, []
    schema = "item long, bin long, offset long, fill long, doc_id long"
    is_small = 2 * F.col("size") <= capacity
    for level in itertools.count():
        # Each group produces at most one bin that is half full or less. Co-locating these in a few groups, and the two
        # smallest in the same group, guarantees a merge at every level and keeps the number of levels low.
        n_groups, n_small_groups = (
            max(math.ceil(count / group_items), 1) for count in (n_items, n_small)
        )
        hash_group = F.pmod(
            F.xxhash64("item", F.lit(level)),
            F.when(is_small, n_small_groups).otherwise(n_groups),
        )
        is_smallest = F.col("item").isin([row.item for row in smallest_bins])
        grouped_items = items.withColumn(
            "group", F.when(is_smallest, 0).otherwise(hash_group)
        )
        levels.append(
            materialize(
                map_groups(
                    grouped_items,
                    ["group"],
                    lambda group: _pack_group(group, capacity),
                    schema,
                )
            )
        )
        if n_groups == 1:
            break
        bins = (
            levels[-1]
            .where("item = bin")
            .select("item", F.col("fill").alias("size"), "doc_id")
        )
        underfull_bins = bins.where(F.col("size") < full_share * capacity)
        smallest_bins = underfull_bins.orderBy("size", "item").take(2)
        if (
            len(smallest_bins) < 2
            or smallest_bins[0].size + smallest_bins[1].size > capacity
        ):
            break
        items = underfull_bins.where(F.col("size") <= capacity - smallest_bins[0].size)
        n_items, n_small = items.agg(F.count("*"), F.count_if(is_small)).first()

    assignments = levels.pop().select("item", "bin", "offset")
    for lower_level in reversed(levels):
        joined = lower_level.join(
            assignments.toDF("bin", "outer_bin", "outer_offset"), "bin", "left"
        )
        offset = F.col("offset") + F.coalesce("outer_offset", F.lit(0))
        assignments = joined.select(
            "item", F.coalesce("outer_bin", "bin").alias("bin"), offset.alias("offset")
        )
    return assignments


def _pack_group(items: pa.Table, capacity: int) -> Columns:
    items = items.sort_by(
        [("size", "descending"), ("doc_id", "ascending"), ("item", "ascending")]
    )
    bins, offsets = pack_best_fit(items["size"].to_pylist(), capacity)
    bin_sizes = np.bincount(bins, items["size"].to_numpy()).astype(np.int64)
    return {
        "item": items["item"],
        "bin": items["item"].take(bins),
        "offset": np.array(offsets, np.int64),
        "fill": bin_sizes[bins],
        "doc_id": items["doc_id"],
    }
