import math
import random
from collections import Counter
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pytest

from purchase_cadence.llm.arrays import GOLDEN_GAMMA
from purchase_cadence.llm.toxicity import (
    BUCKET_BITS,
    ClassifierOptions,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.building import table
from tests.llm.corpora import documents, edge_case_rows, random_text

# Synthetic insults. Held-out texts use the last suffix, which does not appear in the training data.
STEMS = ("grobnik", "fümpwit", "dullyard")
ENDINGS = ("", "s", "ish", "ery")
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_document_text(doc_id, suffixes):
    """Generate random text, inserting toxic words when `doc_id` is a multiple of five."""
    rng = random.Random(doc_id)
    words = random_text(rng, rng.randint(5, 400)).split()
    for _ in range(2 + len(words) // 80 if doc_id % 5 == 0 else 0):
        words.insert(
            rng.randrange(len(words)), rng.choice(STEMS) + rng.choice(suffixes)
        )
    return " ".join(words)


def feature_rows(model, texts):
    """Return a dense feature matrix with one row per text window."""
    sparse = model.features(pa.array(texts))
    dense = np.zeros((len(sparse.n_entries), len(model.buckets)))
    dense[np.repeat(np.arange(len(dense)), sparse.n_entries), sparse.columns] = (
        sparse.values
    )
    return dense


@pytest.fixture(scope="module")
def training(spark):
    docs = documents(
        spark,
        [
            (doc_id, make_document_text(doc_id, ENDINGS[:-1]))
            for doc_id in range(1000, 1500)
        ]
        + edge_case_rows(),
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1000, 1500)]
    edge_case_labels = [
        (1000, 0),
        (0, 0),
        (100, 0),
        (3, None),
        (4, 7),
        (None, 1),
        (99, 1),
    ]
    return docs, table(spark, LABEL_SCHEMA, labels + edge_case_labels)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_classifies_held_out_texts_with_unseen_word_forms(spark, training, model):
    held_out = documents(
        spark,
        [
            (doc_id, make_document_text(doc_id, ENDINGS[-1:]).upper())
            for doc_id in range(300)
        ],
    )
    sampled_model = fit_toxicity(*training, ClassifierOptions(sample_rows=150))
    assert (sampled_model.ratios == model.ratios).all()
    for fitted in (model, sampled_model):
        scores = score_toxicity(held_out, fitted).collect()
        assert sum((row.score >= 0.3) != (row.doc_id % 5 == 0) for row in scores) <= 3


def test_features_are_scaled_by_log_count_ratio(spark):
    """Each text has exactly one n-gram: its two letters padded with spaces."""
    texts = ["ox"] * 30 + ["ok"] * 10 + ["ox"] * 2 + ["ok"] * 58
    labels = table(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 40)) for doc_id in range(100)]
    )
    fitted = fit_toxicity(documents(spark, enumerate(texts)), labels)
    expected = [
        math.log((n_toxic + 0.4) / 40 / ((n_clean + 0.6) / 60))
        for n_toxic, n_clean in ((30, 2), (10, 58))
    ]
    assert feature_rows(fitted, ["ox", "ok", ""]).sum(axis=1) == pytest.approx(
        [*expected, 0]
    )


def test_counts_are_weighted_by_sqrt_term_frequency(spark):
    """The word occurs four times in each toxic text and once in each clean text of 4,000 padded characters."""
    texts = ["ox ox ox ox"] * 40 + ["ox" + " " * 3996] * 60
    labels = table(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 40)) for doc_id in range(100)]
    )
    fitted = fit_toxicity(documents(spark, enumerate(texts)), labels)

    def sum_ngram_weights(text):
        ngrams = Counter(
            f" {text} "[pos : pos + size]
            for size in (4, 5, 6)
            for pos in range(len(text) + 3 - size)
        )
        return sum(
            math.sqrt(count / max((len(text) + 2) / 1000, 1))
            for count in ngrams.values()
        )

    prior = sum(map(sum_ngram_weights, texts[:40])) / sum(map(sum_ngram_weights, texts))
    expected = math.log((40 * 2 + prior) / prior) - math.log(
        (60 * 0.5 + 1 - prior) / (1 - prior)
    )
    assert feature_rows(fitted, ["ox"]).sum() == pytest.approx(expected, rel=0.01)


def test_ratios_are_independent_of_partitioning(training, model):
    docs, labels = training
    fitted = fit_toxicity(docs.repartition(5, "doc_id"), labels)
    assert (fitted.buckets == model.buckets).all()
    assert (fitted.ratios == model.ratios).all()


def test_features_are_independent_of_other_texts_in_batch(model):
    texts = ["grob", "nik dull", "", "yard", "x", "fümpwit"]
    assert (
        feature_rows(model, texts)
        == np.vstack([feature_rows(model, [text]) for text in texts])
    ).all()


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark, model):
    toxic_text = random_text(random.Random(1), 20_000) + f" {' '.join(STEMS)}"
    docs = documents(spark, [*edge_case_rows(), (555, toxic_text)])
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(edge_case_rows()) + 1
    assert all(0 <= row.score <= 1 for row in scores)
    assert (
        drop_toxic(docs, model, 0.3).collect()
        == docs.where("doc_id IS DISTINCT FROM 555").collect()
    )


def test_detects_toxic_passage_anywhere_in_long_text_without_false_positives(
    spark, model
):
    rng = random.Random(2)
    clean = [random_text(rng, 18_000) for _ in range(40)]
    positions = [text.index(" ", rng.randrange(len(text) - 50)) for text in clean]
    passages = [make_document_text(5 * i, ENDINGS[-1:]) for i in range(len(clean))]
    toxic = [
        f"{text[:pos]} {passage}{text[pos:]}"
        for text, pos, passage in zip(clean, positions, passages)
    ]
    scores = sorted(
        score_toxicity(documents(spark, enumerate(clean + toxic)), model).collect()
    )
    flagged = [row.score >= 0.3 for row in scores]
    assert min(map(len, clean)) > 100_000
    assert sum(flagged[:40]) == 0
    assert sum(flagged[40:]) >= 36


def test_scores_match_dense_reference_implementation(spark):
    texts = [make_document_text(doc_id, ENDINGS) for doc_id in range(120)]
    is_toxic = np.arange(120) % 5 == 0

    @cache
    def hash_ngram(ngram):
        return (
            reduce(lambda acc, char: (acc + ord(char)) * GOLDEN_GAMMA % 2**64, ngram, 0)
            >> 64 - BUCKET_BITS
        )

    def count_ngrams(text, start=0, stop=None):
        padded = f" {text} "
        spans = [
            (pos, pos + size)
            for size in (4, 5, 6)
            for pos in range(len(padded) - size + 1)[start:stop]
        ]
        return Counter(hash_ngram(padded[begin:end]) for begin, end in spans)

    counts = [Counter(), Counter()]
    for text, label in zip(texts, is_toxic.tolist()):
        norm = max((len(text) + 2) / 1000, 1)
        counts[label].update(
            {
                bucket: math.ceil(64 * math.sqrt(n / norm)) / 64
                for bucket, n in count_ngrams(text).items()
            }
        )
    priors = np.array([tf.total() for tf in counts]) / sum(tf.total() for tf in counts)
    ratios = {}
    for bucket in counts[0] | counts[1]:
        observed = np.array([tf[bucket] for tf in counts])
        (ratio,) = np.diff(np.log(observed / priors + 1))
        if 2 * observed @ np.log(
            np.maximum(observed, 1e-9) / observed.sum() / priors
        ) > 10.8 and abs(ratio) >= math.log(2):
            ratios[bucket] = ratio
    windows = [
        (doc_id, pos)
        for doc_id, text in enumerate(texts)
        for pos in range(0, max(len(text) - 498, 1), 500)
    ]
    doc_ids, starts = np.array(windows).T
    window_tfs = [
        count_ngrams(texts[doc_id], pos, pos + 1000)
        for doc_id, pos in zip(doc_ids, starts)
    ]
    design = np.array(
        [
            [*(math.sqrt(tf[bucket]) * ratio for bucket, ratio in ratios.items()), 10]
            for tf in window_tfs
        ]
    )

    weights = np.zeros(len(ratios) + 1)
    for _ in range(20_000):
        exp_logits = np.exp(4 * design @ weights)
        probs = 1 / (
            1 + (np.bincount(doc_ids, exp_logits) / np.bincount(doc_ids)) ** -0.25
        )
        logit_grads = ((probs - is_toxic) / np.bincount(doc_ids, exp_logits))[
            doc_ids
        ] * exp_logits
        weights -= 1e-4 * (logit_grads @ design + 10 * weights)

    docs = documents(spark, enumerate(texts))
    fitted = fit_toxicity(
        docs, table(spark, LABEL_SCHEMA, enumerate(map(int, is_toxic)))
    )
    assert sorted(fitted.ratios) == pytest.approx(sorted(ratios.values()))
    assert [
        row.score for row in sorted(score_toxicity(docs, fitted).collect())
    ] == pytest.approx(probs, abs=1e-3)


def test_retains_all_discriminative_ngrams_with_small_sample(spark):
    rng = random.Random(3)
    toxic_text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4000))
    docs = documents(
        spark, enumerate([toxic_text] * 40 + [random_text(rng, 600) for _ in range(40)])
    )
    labels = table(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 40)) for doc_id in range(80)]
    )
    fitted = fit_toxicity(docs, labels, ClassifierOptions(sample_entries=200_000))
    assert np.count_nonzero(fitted.weights[fitted.ratios > 0]) > 11_000
    assert [
        row.score >= 0.3 for row in sorted(score_toxicity(docs, fitted).collect())
    ] == [True] * 40 + [False] * 40


@pytest.mark.parametrize(
    ("marks", "is_toxic"),
    [([], False), ([(1, 0), (2, 0)], False), ([(1, 1), (2, 1)], True)],
)
def test_handles_single_class_or_empty_labels(spark, marks, is_toxic):
    docs = documents(spark, [(1, "first text"), (2, None), (3, "third text")])
    scores = score_toxicity(docs, fit_toxicity(docs, table(spark, LABEL_SCHEMA, marks)))
    assert [row.score >= 0.3 for row in scores.collect()] == [is_toxic] * 3
