import math
import random
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from purchase_cadence.llm.language_model import (
    OWN_SYMBOLS,
    SPELLING_CLASSES,
    TrainingOptions,
    fit_language_model,
)
from purchase_cadence.llm.log_bilinear import LogBilinear
from purchase_cadence.llm.words import split_words
from purchase_cadence.scaling.limits import SHUFFLE_PARTITIONS_KEY, settings
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, random_text, words


def unigram_rows(rows, training_texts):
    """Compute the exact token counts and unigram score expected for each row. None represents the end token."""
    counts = Counter(token for text in training_texts for token in [*words(text), None])
    total = counts.total() + len(counts) + 1
    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(counts[token] > 0 for token in tokens),
            "base_score": math.fsum(
                math.log10((counts[token] + 1) / total) for token in tokens
            ),
        }
        for doc_id, tokens in ((doc_id, [*words(text), None]) for doc_id, text in rows)
    ]


@pytest.fixture
def small_model():
    rng = np.random.default_rng(0)
    model = LogBilinear.untrained(rng.dirichlet(np.ones(7)), 3, rng)
    return replace(model, weights=rng.normal(0, 0.5, len(model.weights)))


def test_probabilities_sum_to_one_for_every_context(small_model):
    probabilities = np.exp(
        small_model.normalised().log_probabilities(
            np.array(list(product(range(7), repeat=3)))
        )
    )
    assert probabilities.reshape(49, 7).sum(axis=1) == pytest.approx(
        np.ones(49), abs=1e-6
    )


def test_noise_contrastive_gradient_matches_finite_differences(small_model):
    rng = np.random.default_rng(1)
    trigrams = rng.integers(0, 7, (6, 3))
    noise = rng.integers(0, 7, (2, 4))

    def objective(weights):
        contexts, targets, matrices, biases = small_model.parts(weights)
        total = 0
        for i, (first, second, third) in enumerate(trigrams):
            odds = (
                np.exp(
                    targets @ (np.append(contexts[first], contexts[second]) @ matrices)
                    + biases
                )
                / 4
            )
            total += (
                np.log(odds[third] / (1 + odds[third]))
                - np.log1p(odds[noise[i // 3]]).sum()
            )
        return total

    steps = 1e-6 * np.eye(len(small_model.weights))
    numerical_gradient = [
        (objective(small_model.weights + step) - objective(small_model.weights - step))
        / 2e-6
        for step in steps
    ]
    assert small_model.gradient(trigrams, noise) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_edge_case_counts_are_exact_regardless_of_broadcast_vocabulary_size(spark):
    rows = [*edge_case_rows(), (200, "only held out " * 700 + "y" * 99)]
    docs = documents(spark, rows)
    is_held_out = F.col("doc_id").isin(4, 200)
    training_texts = [text for doc_id, text in rows if doc_id not in (4, 200)]
    models = [
        fit_language_model(docs, is_held_out, TrainingOptions(broadcast_words=n))
        for n in (OWN_SYMBOLS, 10**5)
    ]
    joined_df, broadcast_df = (model.score(docs) for model in models)
    assert len(models[0].common.words) <= OWN_SYMBOLS < len(models[1].common.words)
    assert models[0].n_tokens == sum(len(words(text)) + 1 for text in training_texts)
    assert (
        models[0].masses.sum()
        == models[0].n_tokens + models[0].n_distinct + SPELLING_CLASSES
    )
    assert_same_rows(joined_df.drop("score"), unigram_rows(rows, training_texts))
    assert_same_rows(joined_df, broadcast_df, tolerance=1e-5)
    assert all(-math.inf < row.score < 0 for row in joined_df.collect())


def test_held_out_text_outscores_shuffled_text_and_does_not_leak_into_training(spark):
    rng = random.Random(0)
    phrases = [random_text(rng, 4) for _ in range(40)]
    rows = [(doc_id, " ".join(rng.choices(phrases, k=60))) for doc_id in range(900)]
    model = fit_language_model(documents(spark, rows).coalesce(2), F.col("doc_id") < 50)
    shuffled_rows = [
        (-1 - doc_id, " ".join(rng.sample(words(text), 240)))
        for doc_id, text in rows[:50]
    ]
    scores = {
        row.doc_id: row
        for row in model.score(documents(spark, rows[:50] + shuffled_rows)).collect()
    }
    for doc_id in range(50):
        assert scores[doc_id].score > 0.6 * scores[doc_id].base_score
        assert scores[-1 - doc_id].score < scores[doc_id].base_score

    modified_rows = [
        (doc_id, "other words " * 9 if doc_id < 50 else text) for doc_id, text in rows
    ]
    retrained_model = fit_language_model(
        documents(spark, modified_rows).coalesce(2), F.col("doc_id") < 50
    )
    eval_df = documents(spark, [rows[0], modified_rows[1]])
    assert_same_rows(
        retrained_model.score(eval_df), model.score(eval_df), tolerance=1e-5
    )


def test_scores_match_per_token_softmax_regardless_of_partitioning(spark):
    rng = random.Random(1)
    options = TrainingOptions(trainer_tokens=700)
    rows = [(doc_id, random_text(rng, rng.randrange(60))) for doc_id in range(300)]
    model = fit_language_model(documents(spark, rows).coalesce(1), None, options)
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "3"}):
        repartitioned_model = fit_language_model(
            documents(spark, rows[::-1]).repartition(16), None, options
        )
    scored_df = model.score(documents(spark, rows[:20]))
    scorer = model.scores
    assert_same_rows(
        repartitioned_model.score(documents(spark, rows[:20])),
        scored_df,
        tolerance=1e-6,
    )

    counts = Counter(token for _, text in rows for token in [*words(text), None])
    for row, (_, text) in zip(sorted(scored_df.collect()), rows):
        symbols = [0, 0, *model.common.symbols(split_words(pa.array([text]))), 0]
        expected = 0
        for token, older, newer, symbol in zip(
            [*words(text), None], symbols, symbols[1:], symbols[2:]
        ):
            exp_logits = np.exp(
                scorer.targets @ (scorer.older[older] + scorer.newer[newer])
                + scorer.offsets
            )
            expected += math.log10(
                exp_logits[symbol]
                / exp_logits.sum()
                * (counts[token] + 1)
                / model.masses[symbol]
            )
        assert row.score == pytest.approx(expected, rel=1e-5)


def test_all_tokens_are_out_of_vocabulary_with_empty_training_set(spark):
    rows = [(1, "some words"), (2, None)]
    scored_df = fit_language_model(documents(spark, rows), F.lit(True)).score(
        documents(spark, rows)
    )
    assert_same_rows(scored_df.drop("score"), unigram_rows(rows, []))
