import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from purchase_cadence.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from purchase_cadence.llm.tokenizing import resolve_tokenizer_path
from tests.building import table
from tests.llm.corpora import documents, edge_case_rows, token_ids

VOCABULARY = "byte_bpe_50k.json"


def expected_pieces(rows, capacity):
    """Yield the expected `doc_id`, `piece`, `start` and token IDs for each piece."""
    for doc_id, text in rows:
        ids = token_ids(VOCABULARY, text, 2)
        for piece, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            yield doc_id, piece, max(stop - capacity, 0), tuple(
                ids[max(stop - capacity, 0) : stop]
            )


def count_valid_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in map(sorted, sequences.values()):
        *offsets, total = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == offsets
        assert total <= capacity
    return len(sequences)


@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_enough_capacity(sizes):
    bin_loads = Counter()
    for size, bin_id, offset in zip(sizes, *pack_best_fit(sizes, 20)):
        assert (
            offset
            == bin_loads[bin_id]
            == max(
                (load for load in bin_loads.values() if load + size <= 20), default=0
            )
        )
        bin_loads[bin_id] += size


def test_edge_case_rows_round_trip_through_packing(spark, either_plan):
    rows = [
        *edge_case_rows(),
        *((200 + n_tokens, " the" * (n_tokens - 1)) for n_tokens in (63, 64, 65, 128)),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, rows), resolve_tokenizer_path(VOCABULARY), 2, 64
        ),
        64,
    )
    packed = packed_df.collect()
    assembled = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    actual = [
        (
            *row[:3],
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in packed
    ]
    assert Counter(actual) == Counter(expected_pieces(rows, 64))
    assert count_valid_sequences(packed, 64) == len(sequences)


def test_merging_underfull_bins_removes_most_small_group_overhead(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 300) for _ in range(3000)]
    pieces = table(spark, "doc_id long, length int", enumerate(lengths))
    merged, unmerged = (
        pack_pieces(pieces, 1000, full_share=ratio, group_items=30).collect()
        for ratio in (0.99, 0)
    )
    min_bins = math.ceil(sum(lengths) / 1000)
    assert sorted(row[:2] for row in merged) == list(enumerate(lengths))
    assert (
        count_valid_sequences(merged, 1000) - min_bins
        < (count_valid_sequences(unmerged, 1000) - min_bins) / 2
    )


def test_merging_continues_until_no_two_underfull_bins_fit_together(spark):
    """The few small pieces fit only with each other or with one larger piece, whichever groups they are assigned to."""
    lengths = [900] * 3000 + [300] * 7 + [650]
    packed = pack_pieces(
        table(spark, "doc_id long, length int", enumerate(lengths)),
        1000,
        group_items=50,
    ).collect()
    bin_loads = Counter()
    for row in packed:
        bin_loads[row.sequence_id] += row.length
    assert sum(sorted(bin_loads.values())[:2]) > 1000
    assert count_valid_sequences(packed, 1000) <= 3004


def test_unmergeable_pieces_are_not_shuffled_to_a_single_task(spark):
    pieces = spark.range(500).select(
        F.lit(1).alias("doc_id"), F.lit(6).alias("length"), F.lit("old").alias("offset")
    )
    assert (
        count_valid_sequences(pack_pieces(pieces, 10, group_items=20).collect(), 10)
        == 500
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(table(spark, "doc_id long, length int", [(1, length)]), 10)
