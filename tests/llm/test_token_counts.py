import random
import time
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import models

from purchase_cadence.llm.token_counts import (
    FALLBACK_PENALTY,
    UnigramVocabulary,
    count_tokens,
    score_pretokens,
)
from tests.llm.corpora import SYLLABLES, documents, edge_case_rows, random_text

LETTERS = st.text("abé ", min_size=1, max_size=4)


def viterbi(text, scores):
    """Return the token count and score of the best segmentation of the full text."""
    pieces = {
        bytes([byte]): min(scores.values()) - FALLBACK_PENALTY for byte in range(256)
    }
    pieces |= {piece.encode(): score for piece, score in scores.items()}
    encoded = text.encode()
    max_len = max(map(len, pieces))
    best = [(0, 0.0)]
    for end in range(1, len(encoded) + 1):
        starts = [
            start
            for start in range(end - 1, max(end - max_len, 0) - 1, -1)
            if encoded[start:end] in pieces
        ]
        candidates = [
            (best[start][0] + 1, best[start][1] + pieces[encoded[start:end]])
            for start in starts
        ]
        best.append(max(candidates, key=lambda candidate: candidate[1]))
    return best[-1]


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(0)
    pairs = [first + second for first in SYLLABLES[:6] for second in SYLLABLES[3:]]
    pieces = [
        *"".join(SYLLABLES),
        " ",
        "a l",
        "xx",
        *SYLLABLES,
        *pairs,
        *(f" {syllable}" for syllable in SYLLABLES),
    ]
    return {piece: -rng.uniform(2, 12) for piece in pieces}


@given(
    st.dictionaries(LETTERS, st.integers(-4, -1).map(float), min_size=1),
    st.lists(st.text("abéc ", max_size=12)),
)
@settings(deadline=None)
def test_trie_scoring_matches_per_pretoken_viterbi_including_ties(
    piece_scores, pretokens
):
    for threshold in (0, 2, 99):
        actual = score_pretokens(
            pa.array(pretokens, "string"),
            UnigramVocabulary.from_scores(piece_scores),
            threshold,
        )
        assert list(zip(*actual)) == [
            viterbi(pretoken, piece_scores) for pretoken in pretokens
        ]


def test_scores_megabyte_pretoken_within_time_limit(scores):
    rng = random.Random(1)
    pretokens = [
        "".join(rng.choices(SYLLABLES, k=420_000)),
        *random_text(rng, 500).split(),
    ]
    start_time = time.process_time()
    actual = score_pretokens(pa.array(pretokens), UnigramVocabulary.from_scores(scores))
    assert time.process_time() - start_time < 15
    assert list(zip(*actual)) == [viterbi(pretoken, scores) for pretoken in pretokens]


def test_counts_match_reference_unigram_tokenizer(spark, scores):
    texts = [random_text(random.Random(seed), 200) for seed in range(20)]
    result = count_tokens(
        documents(spark, enumerate(texts)), UnigramVocabulary.from_scores(scores)
    )
    unigram = models.Unigram(list(scores.items()), 0, False)
    assert [row.n_tokens for row in sorted(result.collect())] == [
        len(unigram.tokenize(f" {text}")) for text in texts
    ]


def test_edge_case_rows_match_full_text_viterbi(spark, scores):
    actual = count_tokens(
        documents(spark, edge_case_rows()), UnigramVocabulary.from_scores(scores)
    ).collect()
    expected = [
        (doc_id, *viterbi(f" {text}" if text else "", scores))
        for doc_id, text in edge_case_rows()
    ]
    assert Counter((row.doc_id, row.n_tokens) for row in actual) == Counter(
        row[:2] for row in expected
    )
    assert sorted(row.log_probability for row in actual) == pytest.approx(
        sorted(row[2] for row in expected)
    )
