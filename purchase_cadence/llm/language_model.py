"""Scores documents with a log-bilinear language model that is trained on the corpus itself.

Texts are tokenized by the `words` module, with one end token per text. The neural model predicts a token's symbol from
the previous two: a frequent word has a dedicated symbol, and every other word is hashed into a spelling class. Within a
class, word probabilities are add-one smoothed training counts, with one pseudocount reserved for unseen words. That
makes the model a proper distribution over a vocabulary of any size.

The word counts are exact, cover the whole corpus and stay in Spark. A bounded number of the most frequent words are
broadcast, and the rest are looked up with a join that salts hot keys. Training also uses every training document.
Documents are hash-partitioned across trainers that run Adagrad independently, and Spark averages the weights after each
round. This shuffles only two bytes per word, and the model does not depend on files, partitions or the cluster.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purchase_cadence.llm.arrays import (
    to_binary_array,
    to_list_array,
    bounds,
    from_binary_array,
    mix64,
    row_sums,
    concat_ranges,
)
from purchase_cadence.llm.corpus import (
    Columns,
    map_groups,
    map_text_chunks,
    select_texts,
)
from purchase_cadence.llm.log_bilinear import LogBilinear, Trainer, TrigramScores
from purchase_cadence.llm.words import EncodedWords, split_words
from purchase_cadence.scaling.joins import SizedLookup, join_lookup
from purchase_cadence.scaling.limits import get_shuffle_partitions
from purchase_cadence.scaling.workspace import materialize

END, OWN_SYMBOLS, SPELLING_CLASSES = 0, 512, 512
SYMBOL_TYPE = "<u2"
CHUNK_BYTES = 8 * 2**20
MAX_WORD_BYTES = 48
SENTENCE_TERMINATORS = b".!?"


@dataclass(frozen=True)
class TrainingOptions:
    """Training configuration.

    Attributes:
        dimension: the embedding size.
        averagings: the number of rounds; each trains on one shard of the documents and then averages the weights.
        trainer_tokens: the approximate number of tokens per trainer in each round.
        broadcast_words: the maximum number of word counts to broadcast; at least `OWN_SYMBOLS`. It does not
            affect results.
    """

    dimension: int = 16
    averagings: int = 3
    trainer_tokens: int = 2**20
    broadcast_words: int = 2**18
    seed: int = 0


@dataclass(frozen=True)
class CommonWords:
    """Frequent `words` and their training `counts`, sorted by descending count."""

    words: pa.BinaryArray
    counts: np.ndarray

    @property
    def own(self) -> pa.BinaryArray:
        """The words with dedicated symbols, numbered from 1. All of them occur in the training data."""
        return self.words[: np.count_nonzero(self.counts[: OWN_SYMBOLS - 1])]

    def symbols(self, words: EncodedWords) -> np.ndarray:
        """Map each word to its dedicated symbol, falling back to its spelling class."""
        dedicated_indices = pc.index_in(words.distinct, value_set=self.own)
        symbols = pc.coalesce(
            pc.add(dedicated_indices, 1), pa.array(_spelling_classes(words.distinct))
        ).to_numpy()
        return symbols.astype(SYMBOL_TYPE)[words.codes]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    Attributes:
        word_counts: each `word` and its `count` in the training texts.
        masses: for each symbol, the sum of count + 1 over its words; a spelling class adds 1 for unseen words.
        n_texts, n_tokens, n_distinct: the number of texts, tokens and distinct tokens in the training data.
    """

    word_counts: SizedLookup
    common: CommonWords
    masses: np.ndarray
    scores: TrigramScores
    n_texts: int
    n_tokens: int
    n_distinct: int

    def score(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (seen in training) and two full-text log10 probabilities per row.

        `score` comes from this model and `base_score` from the add-one unigram baseline. A null or empty text is scored
        as just the end token. Duplicate rows and rows with a null id are preserved, empty input gives empty output, and
        other columns are ignored.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.common, self.masses, self.scores, self.n_texts)
        )
        schema = "doc_id long, n_tokens long, n_known long, counts double, symbols double, rare array<binary>"
        texts = select_texts(docs, id_col, text_col)
        partial_scores = map_text_chunks(
            texts,
            lambda chunk: _score_chunk(chunk, *model_bc.value),
            schema,
            CHUNK_BYTES,
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        rare_word_stats = (
            join_lookup(
                partial_scores.select("row", F.explode("rare").alias("word")),
                self.word_counts,
                ["word"],
            )
            .where("count > 0")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_counts"),
            )
        )
        log_counts = F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))
        log_total = float(np.log10(self.n_tokens + self.n_distinct + 1))
        return partial_scores.join(rare_word_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("symbols")).alias("score"),
        )


def fit_language_model(
    docs: DataFrame,
    held_out: Column | None = None,
    options: TrainingOptions = TrainingOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Count words and train on every row for which `held_out` is not true, including duplicates.

    With no training rows, all counts are 0 and the model stays untrained. Ids are only used to distribute duplicate
    texts across trainers, and may be null.
    """
    is_train = F.lit(True) if held_out is None else ~held_out.eqNullSafe(True)
    texts = select_texts(docs, id_col, text_col, is_train.alias("trains"))
    chunk_counts = map_text_chunks(
        texts,
        _count_chunk_words,
        "word binary, symbol long, count long, uses long",
        CHUNK_BYTES,
    )
    agg_exprs = F.sum("count").alias("count"), F.sum("uses").alias("uses")
    word_counts = SizedLookup.of(chunk_counts.groupBy("word", "symbol").agg(*agg_exprs))
    common = _select_common_words(word_counts.table, options.broadcast_words)
    known_words = word_counts.table.where("count > 0")

    n_texts = texts.where("trains").count()
    class_counts = (
        known_words.groupBy("symbol").agg(F.sum("count"), F.count("*")).collect()
    )
    symbols, token_counts, distinct_counts = (
        np.array(class_counts, np.int64).reshape(-1, 3).T
    )
    masses = _compute_symbol_masses(
        symbols, token_counts + distinct_counts, common, n_texts
    )

    model = LogBilinear.untrained(
        masses / masses.sum(), options.dimension, np.random.default_rng(options.seed)
    )
    totals = int(token_counts.sum()) + n_texts, int(distinct_counts.sum()) + (
        n_texts > 0
    )
    train_df = materialize(_encode_symbols(texts.where("trains"), common))
    n_trainers = max(
        math.ceil(totals[0] / options.averagings / options.trainer_tokens), 1
    )
    trainer_id = F.pmod(F.xxhash64("draw"), F.lit(n_trainers)).cast("int")
    for shard in range(options.averagings):
        shard_df = train_df.where(
            F.pmod("draw", F.lit(options.averagings)) == shard
        ).withColumn("trainer", trainer_id)
        partitioned_df = shard_df.repartitionById(
            min(n_trainers, get_shuffle_partitions(docs.sparkSession)), "trainer"
        )
        model = _train(model, partitioned_df, [options.seed, shard])
    return LanguageModel(
        word_counts.select("word", "count"),
        common,
        masses,
        model.normalised(),
        n_texts,
        *totals,
    )


def _split_bounded_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words, replacing oversized words with a space and their digest to bound word size."""
    words = split_words(texts)
    too_long = pc.greater(pc.binary_length(words.distinct), MAX_WORD_BYTES)
    digests = [
        b" " + xxhash.xxh3_128_digest(word)
        for word in words.distinct.filter(too_long).to_pylist()
    ]
    return replace(
        words,
        distinct=pc.replace_with_mask(
            words.distinct, too_long, pa.array(digests, pa.binary())
        ),
    )


def _spelling_classes(words: pa.BinaryArray) -> np.ndarray:
    """Hash each word to a class symbol by its first two bytes (a language hint) and whether it ends a sentence."""
    data, lengths = from_binary_array(words)
    offsets = bounds(lengths)
    first = data[offsets[:-1]]
    second = data[offsets[:-1] + (lengths > 1)]
    last = data[offsets[1:] - 1]
    features = (
        first.astype(np.int64) << 9
        | second.astype(np.int64) << 1
        | np.isin(last, list(SENTENCE_TERMINATORS))
    )
    return OWN_SYMBOLS + (mix64(features) % np.uint64(SPELLING_CLASSES)).astype(
        np.int64
    )


def _count_chunk_words(chunk: pa.RecordBatch) -> Columns:
    words = _split_bounded_words(chunk["text"])
    is_train = np.repeat(chunk["trains"].to_numpy(zero_copy_only=False), words.lengths)
    return {
        "word": words.distinct,
        "symbol": _spelling_classes(words.distinct),
        "count": np.bincount(words.codes[is_train], minlength=len(words.distinct)),
        "uses": np.bincount(words.codes),
    }


def _select_common_words(word_counts: DataFrame, limit: int) -> CommonWords:
    """Select words for dedicated symbols by training count alone, then add the most frequent words across all rows."""
    # Take whole histogram buckets, most frequent first, to avoid sorting the long tail.
    histogram = (
        word_counts.groupBy(F.floor(4 * F.log2("uses")).alias("level"))
        .count()
        .orderBy(F.desc("level"))
        .collect()
    )
    buckets, sizes = np.array(histogram, np.int64).reshape(-1, 2).T
    within_limit = F.floor(4 * F.log2("uses")).isin(
        buckets[np.cumsum(sizes) <= limit - OWN_SYMBOLS].tolist()
    )
    dedicated_words = (
        word_counts.where("count > 0")
        .orderBy(F.desc("count"), "word")
        .limit(OWN_SYMBOLS - 1)
    )
    selected = (
        dedicated_words.union(word_counts.where(within_limit))
        .select("word", "count")
        .distinct()
        .toArrow()
    )
    selected = selected.sort_by([("count", "descending"), ("word", "ascending")])
    return CommonWords(
        selected["word"].cast(pa.binary()).combine_chunks(),
        selected["count"].to_numpy(),
    )


def _compute_symbol_masses(
    classes: np.ndarray, class_masses: np.ndarray, common: CommonWords, n_texts: int
) -> np.ndarray:
    """Compute smoothed counts per symbol, subtracting words with dedicated symbols from their spelling classes."""
    masses = np.ones(OWN_SYMBOLS + SPELLING_CLASSES, np.int64)
    dedicated_masses = common.counts[: len(common.own)] + 1
    masses[: len(dedicated_masses) + 1] = [n_texts + 1, *dedicated_masses]
    masses[classes] += class_masses
    np.subtract.at(masses, _spelling_classes(common.own), dedicated_masses)
    return masses


def _build_trigrams(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build one row per token: the previous two symbols and its own. `END` also pads the start of each text."""
    offsets = bounds(lengths + 2)
    padded = np.full(offsets[-1] + 1, END, np.int32)
    padded[concat_ranges(offsets[:-1] + 2, lengths)] = symbols
    positions = concat_ranges(offsets[:-1], lengths + 1)
    return np.column_stack([padded[shift:][positions] for shift in range(3)])


def _encode_symbols(texts: DataFrame, common: CommonWords) -> DataFrame:
    """Encode each text as `symbols`, with a `draw` hash that determines its shard, trainer and sort order."""
    dedicated_words = CommonWords(
        common.own.take(np.arange(len(common.own))), common.counts[: len(common.own)]
    )

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        words = _split_bounded_words(chunk["text"])
        return {
            "draw": chunk["draw"],
            "symbols": to_binary_array(dedicated_words.symbols(words), words.lengths),
        }

    hashed_df = texts.select(F.xxhash64("doc_id", "text").alias("draw"), "text")
    return map_text_chunks(
        hashed_df, encode_chunk, "draw long, symbols binary", CHUNK_BYTES
    )


def _train(model: LogBilinear, train_df: DataFrame, seed: list[int]) -> LogBilinear:
    """Train one model replica per `trainer` group and average the replicas, weighted by token count."""

    def train_replica(texts: pa.Table) -> Columns:
        trainer = Trainer(
            model, np.random.default_rng([*seed, texts["trainer"][0].as_py()])
        )
        trainer.learn(
            _build_trigrams(
                *from_binary_array(
                    texts.sort_by("draw")["symbols"].combine_chunks(), SYMBOL_TYPE
                )
            )
        )
        weights = trainer.model.weights
        return {
            "weights": to_list_array(weights, np.array([len(weights)])),
            "tokens": np.array([trainer.tokens_seen]),
        }

    replicas = map_groups(
        train_df, ["trainer"], train_replica, "weights array<float>, tokens long"
    )
    weighted_mean = F.sum(F.col("weight").cast("double") * F.col("tokens")) / F.sum(
        "tokens"
    )
    by_position = replicas.select(
        F.posexplode("weights").alias("place", "weight"), "tokens"
    ).groupBy("place")
    averaged = (
        by_position.agg(weighted_mean.cast("float").alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return (
        replace(model, weights=averaged["weight"].to_numpy())
        if len(averaged)
        else model
    )


def _score_chunk(
    chunk: pa.RecordBatch,
    common: CommonWords,
    masses: np.ndarray,
    scores: TrigramScores,
    n_end_tokens: int,
) -> Columns:
    """Compute partial scores for each text, leaving the counts of its `rare` words to a later join.

    `counts` sums log10(count + 1) over the other tokens, and `symbols` sums log10(probability / mass) over all tokens.
    """
    words = _split_bounded_words(chunk["text"])
    trigrams = _build_trigrams(common.symbols(words), words.lengths)
    symbol_scores = (
        scores.log_probabilities(trigrams) / np.log(10)
        - np.log10(masses)[trigrams[:, 2]]
    )
    common_indices = pc.index_in(words.distinct, value_set=common.words)
    counts = pa.array(common.counts).take(common_indices).fill_null(0).to_numpy()
    is_rare = common_indices.is_null().to_numpy(zero_copy_only=False)[words.codes]
    return {
        "doc_id": chunk["doc_id"],
        "n_tokens": words.lengths + 1,
        "n_known": row_sums((counts > 0)[words.codes], words.lengths)
        + (n_end_tokens > 0),
        "counts": row_sums(np.log10(counts + 1)[words.codes], words.lengths)
        + np.log10(n_end_tokens + 1),
        "symbols": row_sums(symbol_scores, words.lengths + 1),
        "rare": to_list_array(
            words.distinct.take(words.codes[is_rare]), row_sums(is_rare, words.lengths)
        ),
    }
