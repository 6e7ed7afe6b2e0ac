import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from purchase_cadence.llm.arrays import bounds, mix64, slice_by_weight
from purchase_cadence.llm.bloom import build_bloom_filter, probe_bloom_filter
from purchase_cadence.llm.components import connected_components
from purchase_cadence.llm.corpus import bounded_sample, deduplicate_by_id, exclude_keys
from purchase_cadence.llm.tokenizing import Encoder
from purchase_cadence.llm.words import (
    distinct_per_row,
    exact_shingle_sets,
    shingle_hashes,
    split_words,
)
from tests.building import table
from tests.llm.corpora import (
    documents,
    shingles,
    smallest_reachable,
    token_ids,
    tokenizer,
    words,
)

FRAGMENTS = [
    *"aAbZ09'.,;!?(-_ \t\n\r\x0b\x1c\x00éÉß́ \u0085 　茶🙂Σ",
    "'s",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=6,
)


def split_by_lengths(values, lengths):
    return [row.tolist() for row in np.split(values, bounds(lengths)[1:-1])]


@given(TEXTS)
@settings(deadline=None)
def test_words_and_shingles_match_reference(texts):
    tokenized = split_words(pa.array(texts))
    actual = [
        [tokenized.distinct[code].as_py().decode() for code in row]
        for row in split_by_lengths(tokenized.codes, tokenized.lengths)
    ]
    assert actual == [words(text) for text in texts]
    expected = [shingles(text, 2) for text in texts]
    for flattened in (
        exact_shingle_sets(pa.array(texts), 2),
        distinct_per_row(*shingle_hashes(pa.array(texts), 2)),
    ):
        shingle_sets = [set(row) for row in split_by_lengths(*flattened)]
        assert flattened[1].tolist() == [len(shingle_set) for shingle_set in expected]
        assert [len(a & b) for a, b in combinations(shingle_sets, 2)] == [
            len(a & b) for a, b in combinations(expected, 2)
        ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("cache_bytes", [500, 2**20])
def test_cached_encoding_matches_reference_tokenizer(name, cache_bytes):
    encoder = Encoder(tokenizer(name), cache_bytes)

    @given(TEXTS | st.lists(st.text(), min_size=1, max_size=3))
    @example(["ends in white space\n\n", "next"])
    @settings(max_examples=400, deadline=None)
    def check_encoding(texts):
        assert split_by_lengths(*encoder.encode(pa.array(texts), 7)) == [
            token_ids(name, text, 7) for text in texts
        ]

    check_encoding()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_unicode_word_encoding_matches_reference_tokenizer(name):
    rng = random.Random(0)
    letters = [letter for letter in map(chr, range(0x600)) if letter.isalpha()]
    texts = [
        f"{letter} {letter}{''.join(rng.choices(letters, k=3))}{letter}."
        for letter in letters
    ]
    actual = split_by_lengths(*Encoder(tokenizer(name)).encode(pa.array(texts), 7))
    assert actual == [token_ids(name, text, 7) for text in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_whitespace_around_added_tokens_matches_reference_tokenizer(name):
    spaces = ["", " ", "\n", "\n\n", "  ", " \n\t "]
    tokens = ["<|endoftext|>", "<|EndOfText|>", "<|startoftext|>"]
    texts = [
        "plain  text",
        *(
            "First story.{}{}{}Second story.".format(*parts)
            for parts in product(spaces, tokens, spaces)
        ),
    ]
    actual = split_by_lengths(*Encoder(tokenizer(name)).encode(pa.array(texts), 2))
    assert actual == [token_ids(name, text, 2) for text in texts]


def test_added_token_is_matched_inside_word():
    extended_tokenizer = Tokenizer.from_str(tokenizer("byte_bpe_50k.json").to_str())
    extended_tokenizer.add_tokens(["zork"])
    assert (
        extended_tokenizer.token_to_id("zork")
        in Encoder(extended_tokenizer).encode(pa.array(["a bazorka"]), 7)[0]
    )


def test_text_is_not_split_when_tokens_span_word_boundaries():
    cross_word_tokenizer = Tokenizer(
        models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")])
    )
    assert split_by_lengths(
        *Encoder(cross_word_tokenizer).encode(pa.array(["e e e", ""]), 9)
    ) == [[2, 2, 0, 9], [9]]


def test_slice_by_weight_covers_every_row_once():
    assert [
        (chunk.start, chunk.stop)
        for chunk in slice_by_weight(np.array([4, 4, 30, 1, 1]), 10)
    ] == [(0, 3), (3, 5)]
    assert list(slice_by_weight(np.array([], int), 10)) == []


def test_connected_components_handles_chain_star_and_incremental_edges(
    spark, either_plan
):
    chain_nodes = random.Random(0).sample(range(24), 24)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 901),
        (901, 900),
    ]
    new_edges = [(150, 901), (950, 951)]
    roots_df = connected_components(table(spark, "a long, b long", edges))
    updated_roots_df = connected_components(
        table(spark, "a long, b long", new_edges), roots_df
    )
    for actual_df, input_edges in (
        (roots_df, edges),
        (updated_roots_df, edges + new_edges),
    ):
        expected = smallest_reachable(range(1000), input_edges)
        assert sorted(actual_df.collect()) == [
            (node, root) for node, root in expected.items() if node != root
        ]


def test_connected_components_converges_on_long_chain(spark):
    roots_df = connected_components(
        spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert roots_df.groupBy("root").count().collect() == [(0, 20_000)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys, absent_keys = np.split(mix64(np.arange(300_000)).view(np.int64), [50_000])
    bloom = build_bloom_filter(spark.createDataFrame(pa.table({"key": keys})))
    assert len(probe_bloom_filter(bloom, keys)) == len(keys)
    assert len(probe_bloom_filter(bloom, absent_keys)) < 10


def test_filters_preserve_columns_and_null_id_rows(spark, either_plan):
    docs = documents(
        spark, [(1, "b"), (1, "a"), (1, "a"), (2, None), (None, "c"), (None, "c")]
    )
    deduplicated_df = deduplicate_by_id(docs, "doc_id", "text")
    filtered_df = exclude_keys(docs, F.col("doc_id"), spark.range(2))
    assert deduplicated_df.columns == filtered_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == {
        (1, "a"): 1,
        (2, None): 1,
        (None, "c"): 2,
    }
    assert Counter(row[:2] for row in filtered_df.collect()) == {
        (2, None): 1,
        (None, "c"): 2,
    }


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, n_partitions), "id", 5000, 400).collect()
        for n_partitions in (1, 7)
    ]
    assert samples[0] == samples[1]
    assert 340 < len(samples[0]) <= 400
    assert bounded_sample(spark.range(50), "id", 50, 400).count() == 50
