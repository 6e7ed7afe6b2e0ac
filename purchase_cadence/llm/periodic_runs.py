"""Detects and collapses periodic runs (consecutive repeats of a word sequence), such as loops in generated text.

For each octave (power-of-two range) of periods, a text is split into overlapping tiles a few periods long, so a text
of n words costs O(n log n). Each tile is searched independently (see `run_tiles`) and emits run fragments. The
fragments are shuffled by document and period, and a window function merges those that are adjacent or overlap.

Consecutive tiles are batched into a strip, which stores their shared words once. Strips are normally searched by the
task that creates them, but those of very long texts are first repartitioned across the cluster. Texts are keyed by
digest, so fragments from identical texts are deduplicated before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from purchase_cadence.llm.arrays import (
    to_binary_array,
    to_list_array,
    bounds,
    from_binary_array,
    row_indices,
    row_sums,
    concat_ranges,
)
from purchase_cadence.llm.corpus import (
    Columns,
    map_partitions,
    map_text_chunks,
    select_texts,
    iter_text_chunks,
    text_digest,
)
from purchase_cadence.llm.run_tiles import find_candidate_tiles, find_tile_periods
from purchase_cadence.llm.words import split_words_verbatim
from purchase_cadence.scaling.joins import join_lookup
from purchase_cadence.scaling.limits import get_shuffle_partitions

STRIP_SCHEMA = "digest binary, octave long, origin long, first_boundary long, n_tiles long, words binary"
FRAGMENT_SCHEMA = "digest binary, period long, start long, stop long"
RUN_FIELDS = ("start", "length", "period")


@dataclass(frozen=True)
class RunOptions:
    """Thresholds and partitioning settings for run detection.

    Attributes:
        min_words: Minimum run length in words.
        min_repeats: Minimum run length in periods. Must be at least 2.
        strip_words: Approximate number of words per strip when batching small tiles. Does not affect the result.
        spread_bytes: Text size above which strips are repartitioned before the search. Does not affect the result.
    """

    min_words: int = 6
    min_repeats: int = 4
    strip_words: int = 16_384
    spread_bytes: int = 2 * 2**20

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("min_repeats must be at least 2.")

    def stride(self, octave: int) -> int:
        """Return the distance between tile boundaries. Every run in the octave has at least this many matches."""
        return max(self.min_words - (2 * octave - 1), (self.min_repeats - 1) * octave)


def collapse_runs(
    docs: DataFrame,
    options: RunOptions = RunOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Collapse periodic runs, returning `doc_id`, `n_words`, `runs`, `n_dropped` and the cleaned `text` for each row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal span of words with
    smallest `period` q. `runs` lists `start`, `length` and `period`, sorted by start and then period; runs may overlap
    or be nested. A word is dropped if it is in any run after that run's first q words. The remaining words are joined
    with single spaces.

    A null or empty text has no words and becomes an empty string. Very long texts are searched in full, for every
    period. Each input row produces one output row, including duplicates and rows with a null id. Empty input returns
    no rows, and other columns are ignored.
    """
    texts = select_texts(docs, id_col, text_col).withColumn(
        "digest", text_digest("text")
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    runs = F.transform(
        sorted_runs,
        lambda run: F.struct(*(run[name].alias(name) for name in RUN_FIELDS)),
    )
    runs_by_digest = (
        _merge_fragments(_find_fragments(texts.drop("doc_id"), options), options)
        .groupBy("digest")
        .agg(runs.alias("runs"))
    )
    texts_with_runs = join_lookup(texts, runs_by_digest, ["digest"], "left").withColumn(
        "runs", F.coalesce("runs", F.array())
    )
    schema = (
        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, n_dropped long, "
        "text string"
    )
    return map_text_chunks(texts_with_runs.drop("digest"), _collapse_chunk, schema)


def _find_fragments(texts: DataFrame, options: RunOptions) -> DataFrame:
    """Find intervals [`start`, `stop`) in which each word equals the word `period` positions later."""
    split_texts = partial(_split_into_strips, options=options)
    search_strips = partial(_find_strip_fragments, options=options)
    is_long = F.octet_length("text") > options.spread_bytes
    short_text_fragments = map_partitions(
        texts.where(~is_long),
        lambda batches: search_strips(map(pa.record_batch, split_texts(batches))),
        FRAGMENT_SCHEMA,
    )
    strips = map_partitions(texts.where(is_long), split_texts, STRIP_SCHEMA)
    repartitioned = strips.repartition(
        get_shuffle_partitions(texts.sparkSession), "digest", "octave", "first_boundary"
    )
    distinct_strips = repartitioned.dropDuplicates(
        ["digest", "octave", "first_boundary"]
    )
    return short_text_fragments.unionByName(
        map_partitions(distinct_strips, search_strips, FRAGMENT_SCHEMA)
    )


def _merge_fragments(fragments: DataFrame, options: RunOptions) -> DataFrame:
    """Merge fragments into runs. A window partition holds at most one fragment for every few words of one text."""
    window = Window.partitionBy("digest", "period").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = F.when(
        prev_max_stop.isNull() | (prev_max_stop < F.col("start")), F.col("start")
    )
    return (
        fragments.distinct()
        .withColumn("opening", run_start)
        .select(
            "digest", "period", F.max("opening").over(window).alias("start"), "stop"
        )
        .groupBy("digest", "period", "start")
        .agg((F.max("stop") + F.col("period") - F.col("start")).alias("length"))
        .where(
            F.col("length")
            >= F.greatest(
                F.lit(options.min_words), options.min_repeats * F.col("period")
            )
        )
    )


def _split_into_strips(
    batches: Iterator[pa.RecordBatch], options: RunOptions
) -> Iterator[Columns]:
    """Yield the strips for each octave.

    `origin` is the index of a strip's first word. Words are dictionary-encoded, with consistent codes within a strip.
    """
    for chunk in iter_text_chunks(batches):
        words, lengths = split_words_verbatim(chunk["text"])
        codes = words.dictionary_encode().indices.to_numpy()
        text_offsets = bounds(lengths)
        for octave in (
            2**power
            for power in range(int(lengths.max() // options.min_repeats).bit_length())
        ):
            stride = options.stride(octave)
            tiles_per_strip = max(options.strip_words // stride, 1)
            tiles_per_text = np.where(
                lengths >= options.min_repeats * octave,
                -(-(lengths - octave) // stride),
                0,
            )
            n_strips = -(-tiles_per_text // tiles_per_strip)
            text_index = row_indices(n_strips)
            first_tile = tiles_per_strip * concat_ranges(
                np.zeros_like(n_strips), n_strips
            )
            n_tiles = np.minimum(
                tiles_per_text[text_index] - first_tile, tiles_per_strip
            )
            origins = np.maximum(first_tile - 1, 0) * stride
            sizes = (
                np.minimum(
                    (first_tile + n_tiles) * stride + 2 * octave, lengths[text_index]
                )
                - origins
            )
            yield {
                "digest": chunk["digest"].take(text_index),
                "octave": np.full(len(text_index), octave),
                "origin": origins,
                "first_boundary": first_tile * stride,
                "n_tiles": n_tiles,
                "words": to_binary_array(
                    codes[concat_ranges(text_offsets[text_index] + origins, sizes)],
                    sizes,
                ),
            }


def _find_strip_fragments(
    batches: Iterator[pa.RecordBatch], options: RunOptions
) -> Iterator[Columns]:
    for batch in batches:
        octaves = batch["octave"].to_numpy()
        for octave in np.unique(octaves).tolist():
            strips = batch.filter(octaves == octave)
            fragments = np.fromiter(
                _find_octave_fragments(strips, octave, options.stride(octave)),
                np.dtype((np.int64, 4)),
            )
            strip_index, period, start, stop = fragments.T
            yield {
                "digest": strips["digest"].take(strip_index),
                "period": period,
                "start": start,
                "stop": stop,
            }


def _find_octave_fragments(
    strips: pa.RecordBatch, octave: int, stride: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the strip index, period, start and stop of each fragment."""
    words, sizes = from_binary_array(strips["words"], "<i4")
    origins, first_boundaries, n_tiles = (
        strips[name].to_numpy() for name in ("origin", "first_boundary", "n_tiles")
    )
    strip_indices = row_indices(n_tiles)
    strip_offsets = bounds(sizes)
    boundaries = first_boundaries[strip_indices] + stride * concat_ranges(
        np.zeros_like(n_tiles), n_tiles
    )
    positions = boundaries + (strip_offsets[:-1] - origins)[strip_indices]
    tiles = find_candidate_tiles(words, positions, octave, stride)
    for strip_index, boundary, position in zip(
        *(column[tiles].tolist() for column in (strip_indices, boundaries, positions))
    ):
        before = words[max(position - stride, strip_offsets[strip_index]) : position]
        after = words[
            position : min(
                position + stride + 2 * octave, strip_offsets[strip_index + 1]
            )
        ]
        for period, left, right in find_tile_periods(
            before.tolist(), after.tolist(), octave, stride
        ):
            yield strip_index, period, boundary - left, boundary + right


def _collapse_chunk(chunk: pa.RecordBatch) -> Columns:
    words, lengths = split_words_verbatim(chunk["text"])
    runs = chunk["runs"].flatten()
    start, length, period = (runs.field(name).to_numpy() for name in RUN_FIELDS)
    start = (
        start + bounds(lengths)[row_indices(chunk["runs"].value_lengths().to_numpy())]
    )
    start_counts, stop_counts = (
        np.bincount(endpoints, minlength=len(words) + 1)
        for endpoints in (start + period, start + length)
    )
    keep_mask = np.cumsum(start_counts - stop_counts)[:-1] == 0
    n_retained = row_sums(keep_mask, lengths)
    return {
        "doc_id": chunk["doc_id"],
        "n_words": lengths,
        "runs": chunk["runs"],
        "n_dropped": lengths - n_retained,
        "text": pc.binary_join(
            to_list_array(words.filter(keep_mask), n_retained),
            pa.scalar(" ", words.type),
        ),
    }
