"""A toxicity classifier: logistic regression on character n-grams, each scaled by its naive Bayes log-count ratio.

The method follows Wang and Manning (2012). Spark counts the n-grams of all labelled texts by class. The counts give
each n-gram its ratio, and all discriminative n-grams become features. Only the last step, fitting one weight per
feature, uses a bounded sample. Scoring is a column expression over whole texts, with no shuffle.

A text is scored over overlapping windows (see `pooled_logistic`), so that clean text around a toxic passage does not
dilute the score.

Both the counts and the features weight an n-gram by the square root of its frequency in a text. This emphasises
repeated insults and downweights the many harmless words that occur incidentally in a long toxic text.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import require_columns
from purchase_cadence.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    bounds,
    from_binary_array,
    row_indices,
    row_sums,
    run_start_mask,
)
from purchase_cadence.llm.corpus import (
    Columns,
    bounded_sample,
    map_partitions,
    map_text_chunks,
    prepare_workers,
    select_texts,
    iter_text_chunks,
    text_or_empty,
)
from purchase_cadence.llm.pooled_logistic import (
    WindowFeatures,
    fit_pooled_logistic,
    sigmoid,
)
from purchase_cadence.scaling.joins import SizedLookup, join_lookup
from purchase_cadence.scaling.workspace import materialize

log = logging.getLogger(__name__)

NGRAM_SIZES = (4, 5, 6)
BUCKET_BITS = 22
# Keep chunks small: each character needs over a hundred bytes of intermediate arrays.
CHUNK_BYTES = 2**18
# Critical value of the G-test at p = 0.001.
MIN_SIGNIFICANCE_SCORE = 10.8
# With enough texts even tiny differences are significant, so an n-gram must also be twice as frequent in one class.
MIN_LOG_RATIO = math.log(2)
# Frequencies are occurrences per this many characters. Shorter texts are treated as having this length.
UNIT_LENGTH = 1000
# Windows are UNIT_LENGTH characters long and overlap by half.
WINDOW_STRIDE = UNIT_LENGTH // 2
# Fixed-point scale: counts are stored as integers, so that their sums do not depend on row order.
N_COUNT_PARTITIONS = 64
# A chunk adds less than 2**21 to a fixed-point count, so this many chunks cannot overflow int32.
CHUNKS_PER_COUNT = 1024
# Maps ASCII whitespace and punctuation to a space.
_ASCII_FOLDED = np.array(
    [code if chr(code).isalnum() else ord(" ") for code in range(128)], np.uint32
)


@dataclass(frozen=True)
class ClassifierOptions:
    """Training options for the classifier.

    Attributes:
        sample_rows: the maximum number of labelled texts used to fit the weights. Counts and ratios use all of them.
        sample_entries: the maximum total number of non-zero features in the sample, which bounds driver memory.
            A text that would exceed it is excluded from the sample.
        penalty: the strength of the L2 penalty on the weights.
    """

    sample_rows: int = 16_384
    sample_entries: int = 2**22
    penalty: float = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """The hash `buckets` of the selected n-grams, their log-count `ratios`, their `weights` and the `intercept`."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return the probability that the text is toxic. A null or empty text is scored by the intercept alone."""
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(replace(self))

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            chunks = iter_text_chunks([pa.record_batch({"text": texts})], CHUNK_BYTES)
            margins = [
                model.features(chunk["text"]).pooled(model.weights)[0]
                for chunk in chunks
            ]
            return pa.array(
                sigmoid(np.concatenate([np.empty(0), *margins]) + model.intercept)
            )

        return toxicity(text_or_empty(text_col))

    def features(self, texts: pa.Array) -> WindowFeatures:
        """Compute sparse features per window: ratio * sqrt(count) for each selected n-gram that starts in it."""
        code_points, lengths = _to_code_points(texts)
        n_windows = np.maximum(-(-lengths // WINDOW_STRIDE) - 1, 1)
        char_offsets = bounds(lengths)
        window_offsets = bounds(n_windows)
        entry_keys = []
        for rows, buckets in _hash_ngrams(code_points, lengths):
            positions = np.flatnonzero(self._is_chosen.take(buckets))
            row, bucket = rows[positions], buckets[positions]
            stride_index = (positions - char_offsets[row]) // WINDOW_STRIDE
            for window in (stride_index - 1, stride_index):
                in_bounds = (window >= 0) & (window < n_windows[row])
                entry_keys.append(
                    ((window_offsets[row] + window) << BUCKET_BITS | bucket)[in_bounds]
                )
        unique_keys, counts = np.unique(np.concatenate(entry_keys), return_counts=True)
        columns = np.searchsorted(self.buckets, unique_keys & 2**BUCKET_BITS - 1)
        n_entries = np.bincount(
            unique_keys >> BUCKET_BITS, minlength=window_offsets[-1]
        )
        return WindowFeatures(
            n_windows, n_entries, columns, np.sqrt(counts) * self.ratios[columns]
        )

    @cached_property
    def _is_chosen(self) -> np.ndarray:
        mask = np.zeros(2**BUCKET_BITS + 1, bool)
        mask[self.buckets] = True
        return mask


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    options: ClassifierOptions = ClassifierOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the classifier on the texts whose id is labelled 0 or 1 in `labels`. Features come from the text only.

    Null ids and other labels are ignored, an id with both labels is toxic, and duplicate documents each count.
    If only one class is present the model predicts that class, and without labels it scores every text as clean.
    """
    require_columns(labels, [id_col, label_col])
    doc_labels = labels.select(
        F.col(id_col).cast("long"), F.col(label_col).cast("int")
    ).toDF("doc_id", "toxic")
    doc_labels = (
        doc_labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = select_texts(docs, id_col, text_col)
    doc_labels = SizedLookup.of(doc_labels)

    buckets, ratios = _select_discriminative_ngrams(
        join_lookup(texts, doc_labels, ["doc_id"])
    )
    model = ToxicityModel(buckets, ratios, np.zeros(len(buckets)), -np.inf)
    ids = SizedLookup.of(
        join_lookup(texts.select("doc_id"), doc_labels, ["doc_id"]).distinct()
    )
    sampled_docs = join_lookup(
        texts,
        bounded_sample(ids.table, "doc_id", ids.n_rows, options.sample_rows),
        ["doc_id"],
    )
    features, targets = _collect_training_sample(
        sampled_docs, model, options.sample_entries
    )
    if not len(targets):
        return model
    weights, intercept = fit_pooled_logistic(
        features, targets, len(buckets), options.penalty
    )
    log.info("Fitted %d weights on %d labelled texts.", len(buckets), len(targets))
    return replace(model, weights=weights, intercept=intercept)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for every row, including duplicates and rows with a null id or text.

    Long texts are not truncated and are scored by their most toxic windows. Empty input gives no rows, and other
    columns are ignored.
    """
    return select_texts(docs, id_col, text_col).select(
        "doc_id", model.score(docs.sparkSession).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, *, text_col: str = "text"
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns regardless of their names.

    Only the text is used, so duplicates are kept or dropped together. Nulls score as empty. Empty input gives no rows.
    """
    return docs.where(model.score(docs.sparkSession, text_col) < threshold)


def _collect_training_sample(
    sampled_docs: DataFrame, model: ToxicityModel, entry_budget: int
) -> tuple[WindowFeatures, np.ndarray]:
    """Collect the features and label of one text per sampled id to the driver, within `entry_budget` non-zeros."""
    broadcast_model = sampled_docs.sparkSession.sparkContext.broadcast(model)
    dtypes = {"n_entries": "<i4", "columns": "<i4", "values": "<f4"}

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        features = broadcast_model.value.features(chunk["text"])
        entries_per_text = row_sums(features.n_entries, features.n_windows)
        lengths = {
            "n_entries": features.n_windows,
            "columns": entries_per_text,
            "values": entries_per_text,
        }
        blobs = {
            name: to_binary_array(getattr(features, name).astype(dtype), lengths[name])
            for name, dtype in dtypes.items()
        }
        return {
            "doc_id": chunk["doc_id"],
            "toxic": chunk["toxic"],
            "size": entries_per_text,
            **blobs,
        }

    schema = "doc_id long, toxic int, size long, n_entries binary, columns binary, values binary"
    grouped_by_id = map_text_chunks(
        sampled_docs, extract_features, schema, CHUNK_BYTES
    ).groupBy("doc_id", "toxic")
    deduplicated = grouped_by_id.agg(F.min(F.struct("size", *dtypes)).alias("first"))
    doc_features = materialize(deduplicated.select("doc_id", "toxic", "first.*"))
    excluded_ids = []
    for _, doc_id, size in sorted(
        doc_features.select(F.xxhash64("doc_id"), "doc_id", "size").collect()
    ):
        if size > entry_budget:
            excluded_ids.append(doc_id)
        else:
            entry_budget -= size
    excluded_lookup = SizedLookup.from_arrow(
        sampled_docs.sparkSession, pa.table({"doc_id": pa.array(excluded_ids, "int64")})
    )
    sample = (
        join_lookup(doc_features, excluded_lookup, ["doc_id"], "anti")
        .toArrow()
        .sort_by("doc_id")
    )
    (n_entries, n_windows), (columns, _), (values, _) = (
        from_binary_array(sample[name].combine_chunks(), dtype)
        for name, dtype in dtypes.items()
    )
    return (
        WindowFeatures(n_windows, n_entries, columns, values),
        sample["toxic"].to_numpy(),
    )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case each text and pad both ends with a space. Return the code points and their count per text."""
    padded = [
        f" {text.decode(errors='replace').lower()} "
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return np.where(
        codes < 128, _ASCII_FOLDED.take(codes, mode="clip"), codes
    ), np.array([*map(len, padded)])


def _hash_ngrams(
    code_points: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each n-gram's text index and hash bucket, per size. N-grams that overrun a text get a sentinel bucket."""
    rows = row_indices(lengths)
    ends = np.cumsum(lengths)
    rolling_hashes = np.zeros(len(code_points), np.uint64)
    for size in range(1, max(NGRAM_SIZES) + 1):
        next_chars = code_points[size - 1 :]
        rolling_hashes[: len(next_chars)] += next_chars
        rolling_hashes *= np.uint64(GOLDEN_GAMMA)
        if size in NGRAM_SIZES:
            buckets = (rolling_hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
            buckets[np.maximum(ends[:, None] - np.arange(1, size), 0)] = 2**BUCKET_BITS
            yield rows, buckets


def _sqrt_frequency(occurrences: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(occurrences / np.maximum(lengths / UNIT_LENGTH, 1))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial sums of square-root frequency per bucket and class, as integers scaled by `N_COUNT_PARTITIONS`."""
    n_buckets = 2**BUCKET_BITS + 1
    chunks = iter_text_chunks(batches, CHUNK_BYTES)
    for first_chunk in chunks:
        counts = np.zeros((2, n_buckets), np.int32)
        for chunk in chain([first_chunk], islice(chunks, CHUNKS_PER_COUNT - 1)):
            code_points, lengths = _to_code_points(chunk["text"])
            pairs = np.concatenate(
                [
                    rows * n_buckets + buckets
                    for rows, buckets in _hash_ngrams(code_points, lengths)
                ]
            )
            pairs.sort()
            starts = np.flatnonzero(run_start_mask(pairs))
            (rows, buckets), occurrences = np.divmod(pairs[starts], n_buckets), np.diff(
                starts, append=len(pairs)
            )
            scaled_counts = np.ceil(
                N_COUNT_PARTITIONS * _sqrt_frequency(occurrences, lengths[rows])
            ).astype(np.int32)
            np.add.at(
                counts.reshape(-1),
                chunk["toxic"].to_numpy()[rows] * n_buckets + buckets,
                scaled_counts,
            )
        seen_buckets = np.flatnonzero(counts[:, :-1].any(axis=0))
        yield {
            "bucket": seen_buckets,
            "clean": counts[0, seen_buckets],
            "toxic": counts[1, seen_buckets],
        }


def _select_discriminative_ngrams(
    labelled_docs: DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that pass the G-test and the log-ratio threshold, in ascending order, and their ratios."""
    partial_counts = map_partitions(
        labelled_docs, _count_ngrams, "bucket long, clean int, toxic int"
    )
    counts = materialize(
        partial_counts.groupBy("bucket").agg(
            *(F.sum(name).alias(name) for name in ("clean", "toxic"))
        )
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not (total_clean and total_toxic):
        return np.empty(0, np.int64), np.empty(0)
    clean = F.col("clean") / N_COUNT_PARTITIONS
    toxic = F.col("toxic") / N_COUNT_PARTITIONS
    toxic_share = total_toxic / (total_clean + total_toxic)

    def g_test_term(observed: Column, expected_share: float) -> Column:
        return (
            2
            * observed
            * F.log(
                F.greatest(observed, F.lit(1 / N_COUNT_PARTITIONS))
                / ((clean + toxic) * expected_share)
            )
        )

    g_statistic = g_test_term(toxic, toxic_share) + g_test_term(clean, 1 - toxic_share)
    # Additive smoothing with one pseudocount, split in proportion to the class totals.
    ratio = F.log((toxic + toxic_share) / toxic_share) - F.log(
        (clean + 1 - toxic_share) / (1 - toxic_share)
    )
    discriminative = counts.where(
        (g_statistic > MIN_SIGNIFICANCE_SCORE) & (F.abs(ratio) >= MIN_LOG_RATIO)
    )
    selected = (
        discriminative.select("bucket", ratio.alias("ratio"))
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()
