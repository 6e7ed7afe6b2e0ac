"""Detects licence notices: names by exact phrase matching, and longer notices by an exact set-similarity join.

Text is represented as a set of word n-grams (unigrams and bigrams), so word order matters. A block is a sliding window
somewhat longer than a template, and matches if it contains a given fraction of the template's n-grams. The join follows
PPJoin (Xiao et al., 2008). N-grams are ordered by document frequency over the whole corpus, rarest first. Only
candidate pairs that share an n-gram in their prefixes, and pass the length and positional filters, are verified. None
of the filters introduces false negatives.

Words outside the template vocabulary cannot add to an overlap, so one scan reduces each text to the positions of its
vocabulary words (hits), and blocks only need to start at those. The templates are passed as arguments, which bounds the
size of every broadcast. The implementation uses only DataFrame functions.
"""

import json
import math
import re
import string
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import with_column_no_pushdown
from purchase_cadence.llm.corpus import select_texts
from purchase_cadence.llm.license_notices import PHRASES, TEMPLATES
from purchase_cadence.scaling.workspace import materialize

# Matches a run of ASCII letters, digits and non-ASCII characters. Assumes A-Z have been lower-cased.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Minimum ratio of block length to template length, in words, to allow for inserted words.
BLOCK_SPAN_FACTOR = 1.25


@dataclass(frozen=True)
class _Template:
    """A compiled template. A `span`-word block must contain `overlap` of its `elements`, including all `required`."""

    label: str
    span: int
    elements: list[int]
    required: list[int]
    overlap: int

    @property
    def prefix(self) -> list[int]:
        """The leading n-grams used for prefix filtering; every matching block contains at least one."""
        return self.elements[: len(self.elements) - self.overlap + 1]


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    min_percent: int = 80,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Label each text with the `phrases` it contains and the `templates` that a block covers by at least `min_percent`.

    Both map a text to its label. All bracketed parts of a template are required. The output columns are:

    - `doc_id` and `n_words`.
    - `n_base`, the number of phrase matches, and `first_word` and `last_word`, their minimum and maximum zero-based
      start positions, or null.
    - `base_labels` from phrases, and `labels` from both phrases and templates: distinct, sorted and comma-separated.
    - `score`: the highest overlap ratio of a matching template, 1 for a phrase match, and 0 if nothing matches.

    A null or empty text has no words and no labels, and long texts are not truncated. Duplicate rows and rows with a
    null id are preserved, empty input gives empty output, and other columns are ignored.
    """
    if not all(map(_tokenize, [*phrases, *templates])):
        raise ValueError("Every phrase and template needs at least one word.")
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template)}
    )
    compiled_templates = [
        _compile_template(text, label, vocabulary, min_percent)
        for text, label in templates.items()
    ]

    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(WORD), 0)
    scanned_df = materialize(
        with_column_no_pushdown(
            select_texts(docs, id_col, text_col), "words", words
        ).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            _find_phrase_matches(F.col("words"), phrases).alias("places"),
            _encode_vocabulary_hits(F.col("words"), vocabulary).alias("hits"),
        )
    )
    agg_exprs = F.collect_set("label").alias("found"), F.max("share").alias("share")
    matches = (
        _find_matching_blocks(scanned_df, compiled_templates, max(len(vocabulary), 1))
        .groupBy("row")
        .agg(*agg_exprs)
    )

    return scanned_df.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        _join_labels(F.col("places.label")).alias("base_labels"),
        _join_labels(F.concat("places.label", F.coalesce("found", F.array()))).alias(
            "labels"
        ),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.coalesce("share", F.lit(0.0)))
        .alias("score"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(
        WORD,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


def _join_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _find_phrase_matches(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return the `start` position and `label` of every exact phrase match."""

    def find_matches(phrase: list[str], label: str) -> Column:
        def match_at(word: Column, start: Column) -> Column:
            is_match = (word == phrase[0]) & (
                F.slice(words, start + 1, len(phrase)) == F.lit(phrase)
            )
            return F.when(
                is_match,
                F.struct(
                    start.cast("long").alias("start"), F.lit(label).alias("label")
                ),
            )

        is_candidate = F.array_contains(words, phrase[0]) & F.array_contains(
            words, phrase[-1]
        )
        return F.when(
            is_candidate, F.array_compact(F.transform(words, match_at))
        ).otherwise(F.array())

    empty_matches = F.array().cast("array<struct<start: long, label: string>>")
    return F.concat(
        empty_matches,
        *(find_matches(_tokenize(phrase), label) for phrase, label in phrases.items()),
    )


def _compile_template(
    text: str, label: str, vocabulary: list[str], min_percent: int
) -> _Template:
    """Encode a template: unigram ids are vocabulary indices, and bigram ids follow them. Spans are powers of two."""

    def encode_ngrams(part: str) -> set[int]:
        codes = [vocabulary.index(word) for word in _tokenize(part)]
        return {
            *codes,
            *(
                (first + 1) * len(vocabulary) + second
                for first, second in pairwise(codes)
            ),
        }

    required = {
        ngram for part in re.findall(r"\[(.*?)]", text) for ngram in encode_ngrams(part)
    }
    span = 2 ** math.ceil(math.log2(BLOCK_SPAN_FACTOR * len(_tokenize(text))))
    min_overlap = -(-min_percent * len(encode_ngrams(text)) // 100)
    return _Template(
        label, span, sorted(encode_ngrams(text)), sorted(required), min_overlap
    )


def _encode_vocabulary_hits(words: Column, vocabulary: list[str]) -> Column:
    """Encode each in-vocabulary word as a hit: position * vocabulary size + vocabulary index."""
    vocab_array = F.lit(vocabulary).cast("array<string>")

    def encode_hit(word: Column, pos: Column) -> Column:
        return F.when(
            word.isin(vocabulary),
            pos.cast("long") * len(vocabulary)
            + F.array_position(vocab_array, word)
            - 1,
        )

    return F.array_compact(F.transform(words, encode_hit))


def _place(hit: Column, vocab_size: int) -> Column:
    return F.call_function("div", hit, F.lit(vocab_size))


def _encode_bigram(hit: Column, index: Column, vocab_size: int) -> Column:
    """Return the id of the bigram starting at `index` in the `hits` column, or null if no adjacent hit follows."""
    next_hit = F.get("hits", index + 1)
    is_adjacent = _place(next_hit, vocab_size) == _place(hit, vocab_size) + 1
    return F.when(
        is_adjacent, (hit % vocab_size + 1) * vocab_size + next_hit % vocab_size
    )


def _extract_template_ngrams(vocab_size: int, known_ngrams: list[int]) -> Column:
    """Return the distinct unigrams and bigrams in the `hits` column that occur in a template (`known_ngrams`)."""
    bigrams = F.filter(
        F.transform("hits", lambda hit, index: _encode_bigram(hit, index, vocab_size)),
        lambda bigram: bigram.isin(known_ngrams),
    )
    return F.array_union(F.transform("hits", lambda hit: hit % vocab_size), bigrams)


def _blocks(
    scanned_df: DataFrame, templates: list[_Template], vocab_size: int
) -> DataFrame:
    """Return the `row`, `span`, `least_overlap` and `hits` of blocks that may match a template with the same span.

    A candidate needs an n-gram from such a template's prefix and enough hits, so ordinary prose produces very few.
    """
    schema = "array<struct<first: int, span: int, least_overlap: int>>"

    def find_block_starts(span: int) -> Column:
        span_templates = [template for template in templates if template.span == span]
        prefix_ngrams = sorted(
            {ngram for template in span_templates for ngram in template.prefix}
        )
        min_overlap = min(template.overlap for template in span_templates)

        def get_candidate_starts(hit: Column, index: Column) -> Column:
            in_prefix = (hit % vocab_size).isin(prefix_ngrams) | _encode_bigram(
                hit, index, vocab_size
            ).isin(prefix_ngrams)
            return F.when(
                in_prefix, F.sequence(F.greatest(index - span + 1, F.lit(0)), index)
            )

        def has_enough_hits(index: Column) -> Column:
            # Each additional hit contributes at most one unigram and one bigram.
            first, last = (
                _place(F.get("hits", index + offset), vocab_size)
                for offset in (0, min_overlap // 2)
            )
            return last < first + span

        starts = F.filter(
            F.array_distinct(
                F.flatten(F.array_compact(F.transform("hits", get_candidate_starts)))
            ),
            has_enough_hits,
        )
        return F.transform(
            starts, lambda index: F.struct(index + 1, F.lit(span), F.lit(min_overlap))
        ).cast(schema)

    all_starts = F.concat(
        F.array().cast(schema),
        *map(find_block_starts, sorted({template.span for template in templates})),
    )
    starts_df = scanned_df.select("row", "hits", all_starts.alias("starts")).select(
        "row", "hits", F.inline_outer("starts")
    )
    # Slice in a separate step so that generated code passes on the slice and never copies the full hits array.
    sliced_df = with_column_no_pushdown(
        starts_df.where("span IS NOT NULL"), "hits", F.slice("hits", "first", "span")
    )
    block_end = _place(F.get("hits", 0), vocab_size) + F.col("span")
    return sliced_df.withColumn(
        "hits", F.filter("hits", lambda hit: _place(hit, vocab_size) < block_end)
    )


def _find_matching_blocks(
    scanned_df: DataFrame, templates: list[_Template], vocab_size: int
) -> DataFrame:
    """Return `row`, `label` and `share` (overlap ratio) per matching block-template pair; may contain duplicates."""
    known_ngrams = sorted(
        {ngram for template in templates for ngram in template.elements}
    )
    ngrams = _extract_template_ngrams(vocab_size, known_ngrams)
    doc_frequencies = dict(
        scanned_df.select(F.explode(ngrams).alias("element"))
        .groupBy("element")
        .count()
        .collect()
    )
    # Ranks are negated positions in this list, so rare n-grams sort first and frequent ones are fastest to look up.
    ngrams_by_frequency = sorted(
        known_ngrams, key=lambda ngram: -doc_frequencies.get(ngram, 0)
    )
    sort_rarest_first = partial(sorted, key=ngrams_by_frequency.index, reverse=True)
    templates = [
        replace(template, elements=sort_rarest_first(template.elements))
        for template in templates
    ]

    def rank_ngrams(ngrams_col: str) -> Column:
        order = _typed_literal(ngrams_by_frequency, "array<long>")
        return F.sort_array(
            F.transform(ngrams_col, lambda ngram: -F.array_position(order, ngram))
        )

    schema = "array<struct<label: string, span: int, elements: array<long>, required: array<long>, overlap: int>>"
    prefix_index = (
        scanned_df.sparkSession.tvf.inline(
            _typed_literal([*map(asdict, templates)], schema)
        )
        .select(
            "label",
            "span",
            "overlap",
            rank_ngrams("required").alias("required"),
            rank_ngrams("elements").alias("template"),
        )
        .select(
            "*", _overlap_prefix("template", "overlap").alias("template_place", "rank")
        )
    )
    blocks = with_column_no_pushdown(
        _blocks(scanned_df, templates, vocab_size), "elements", ngrams
    )
    ranked_blocks = with_column_no_pushdown(
        blocks.where(F.size("elements") >= F.col("least_overlap")),
        "block",
        rank_ngrams("elements"),
    )
    probes = ranked_blocks.select(
        "row",
        "span",
        "block",
        _overlap_prefix("block", "least_overlap").alias("block_place", "rank"),
    )

    length_filter = F.size("block") >= F.col("overlap")
    max_overlap = F.least(
        F.size("block") - F.col("block_place"),
        F.size("template") - F.col("template_place"),
    )
    intersection_size = F.size(F.array_intersect("block", "template"))
    return (
        probes.join(F.broadcast(prefix_index), ["span", "rank"])
        .where(
            length_filter
            & (max_overlap >= F.col("overlap"))
            & (intersection_size >= F.col("overlap"))
        )
        .where(F.size(F.array_except("required", "block")) == 0)
        .select("row", "label", (intersection_size / F.size("template")).alias("share"))
    )


def _overlap_prefix(ranks_col: str, overlap_col: str) -> Column:
    """Explode a set's prefix. Two sets that meet the overlap threshold have their rarest shared n-gram in both prefixes."""
    return F.posexplode(
        F.slice(ranks_col, 1, F.size(ranks_col) - F.col(overlap_col) + 1)
    )


def _typed_literal(value: list, schema: str) -> Column:
    """Embed a typed literal in the query plan; `createDataFrame` would start Python workers to read it."""
    return F.from_json(F.lit(json.dumps(value)), schema)
