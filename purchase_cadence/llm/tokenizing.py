"""Encode text with a Hugging Face `tokenizers` file, encoding each distinct word once per worker.

A tokenizer spends nearly all its time on words it has already seen. Texts are therefore split where the
pre-tokenizer would split them anyway, and only segments missing from a bounded cache are passed to the library.
A plain word is a single pre-token with a known normalized form, so it takes a fast path to the subword model.
The library extracts added tokens before any other step, so texts that contain one are not split.
"""

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from purchase_cadence.llm.arrays import (
    to_binary_array,
    bounds,
    from_binary_array,
    row_sums,
)

TOKENIZER_DIR = "TOKENIZER_DIR"
ID_TYPE = "<u4"
ENCODING_CHUNK_BYTES = 4 * 2**20
CACHE_BYTES = 48 * 2**20

_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, list(b" \t\n\r"))
_IS_LETTER = np.isin(_BYTES | 0x20, range(ord("a"), ord("z") + 1))
_IS_PUNCTUATION = np.isin(_BYTES, list(b",.;:!?"))
# In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
_STARTS_NON_WHITESPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
# Cased Latin, Greek and Cyrillic letters, none of which combines with an adjacent character.
_LETTERS = [
    letter
    for letter in map(chr, range(0x530))
    if letter.isalpha() and letter.lower() != letter.upper()
]
# Covers every kind of split point and word, to check which optimizations leave a tokenizer's output unchanged.
_PROBE_TEXT = "It's here,  and there.\n\nWhy?\tNo; 12 345: (a) é b!'s \r\n  in the end of the U.S. (...) - camelCase aΩБ "


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR], filename)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], "Encoder"]:
    """Return a function that loads the encoder in any task. The file is broadcast, so executors need no local copy."""
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return lambda: _load_encoder(definition.value)


def split_into_segments(
    texts: pa.Array,
    split_mask_fn: Callable[[np.ndarray], np.ndarray],
    skip_split: np.ndarray | None = None,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each byte marked by `split_mask_fn`. Return the segments and the segment count per text."""
    content, lengths = from_binary_array(texts)
    split_mask = split_mask_fn(content)
    offsets = bounds(lengths)
    if skip_split is not None and skip_split.any():
        split_mask &= np.repeat(~skip_split, lengths)
    # Ignore splits at a text's last byte, where `split_mask_fn` may have looked ahead into the next text.
    split_mask[offsets[1:][lengths > 0] - 1] = False
    split_mask[offsets[:-1][lengths > 0]] = True
    segment_starts = np.flatnonzero(split_mask)
    segments = to_binary_array(content, np.diff(segment_starts, append=len(content)))
    return segments.dictionary_encode(), np.diff(
        np.searchsorted(segment_starts, offsets)
    )


class Encoder:
    """Caching encoder that matches `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, tokenizer: Tokenizer, cache_bytes: int = CACHE_BYTES) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self._model = tokenizer.model
        self._cache_bytes = cache_bytes
        self._cache = pa.table(
            {"segment": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
        )
        self._may_cut = _word_boundary_mask
        self._spelling = _build_pretoken_char_map(tokenizer)
        self._plain_word = re.compile(
            f" ?[{''.join(filter(str.isalpha, map(chr, self._spelling))) or 'a'}]+"
        )
        self._added = "|".join(
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        if not self._passes_probe():
            self._spelling = {}
        if not self._passes_probe():
            self._may_cut = _no_split_mask

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the token count per text."""
        has_added_token = (
            np.asarray(pc.match_substring_regex(texts, self._added, ignore_case=True))
            if self._added
            else None
        )
        segments, segments_per_text = split_into_segments(
            texts, self._may_cut, has_added_token
        )
        token_ids, tokens_per_segment = from_binary_array(
            self._look_up(segments.dictionary).take(segments.indices), ID_TYPE
        )
        lengths = row_sums(tokens_per_segment, segments_per_text)
        return np.insert(token_ids, np.cumsum(lengths), end_id), lengths + 1

    def _passes_probe(self) -> bool:
        segments = split_into_segments(pa.array([_PROBE_TEXT]), self._may_cut)[
            0
        ].dictionary_decode()
        expected_ids = self.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        return (
            from_binary_array(self._encode(segments), ID_TYPE)[0].tolist()
            == expected_ids
        )

    def _look_up(self, segments: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of distinct segments. If the cache is full, evict entries not used by this call."""
        indices = pc.index_in(self._cache["segment"], value_set=segments)
        hits = self._cache.filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(segments)), hit_indices)
        uncached_segments = segments.take(miss_indices)
        misses = pa.table(
            {"segment": uncached_segments, "ids": self._encode(uncached_segments)}
        )
        self._cache = pa.concat_tables(
            [self._cache if self._cache.nbytes < self._cache_bytes else hits, misses]
        )
        order = np.empty(len(segments), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(segments))
        return pa.concat_tables([hits, misses])["ids"].combine_chunks().take(order)

    def _encode(self, segments: pa.BinaryArray) -> pa.BinaryArray:
        token_ids, lengths = array("I"), []
        for segment in segments.to_pylist():
            text = segment.decode(errors="replace")
            if self._spelling and self._plain_word.fullmatch(text):
                segment_token_ids = [
                    token.id
                    for token in self._model.tokenize(text.translate(self._spelling))
                ]
            else:
                segment_token_ids = self.tokenizer.encode(
                    text, add_special_tokens=False
                ).ids
            token_ids.extend(segment_token_ids)
            lengths.append(len(segment_token_ids))
        return to_binary_array(
            np.array(token_ids, ID_TYPE), np.array(lengths, np.int64)
        )


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> Encoder:
    return Encoder(Tokenizer.from_str(definition))


def _build_pretoken_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space and each letter within a word to their normalized, pre-tokenized forms.

    Return an empty map if a plain word could contain an added token, since the subword model does not handle those.
    """

    def extract_pretoken_form(text: str, pattern: str) -> str | None:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pretokens = (
            tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            if tokenizer.pre_tokenizer
            else []
        )
        match = re.fullmatch(pattern, pretokens[0][0]) if len(pretokens) == 1 else None
        return match and match[1]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (space_form := extract_pretoken_form(" a", "(.*)a")) is None or any(
        re.fullmatch(r" ?\w*", token.content) for token in added_tokens
    ):
        return {}
    return {ord(" "): space_form} | {
        ord(letter): form
        for letter in _LETTERS
        if (form := extract_pretoken_form(f"a{letter}a", "a(.+)a"))
    }


def _word_boundary_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask marking the last whitespace byte before a word and sentence punctuation after a letter."""
    split_mask = np.zeros(len(content), bool)
    prev_bytes, next_bytes = content[:-1], content[1:]
    split_mask[:-1] = _IS_SPACE.take(prev_bytes) & _STARTS_NON_WHITESPACE.take(
        next_bytes
    )
    split_mask[1:] |= _IS_LETTER.take(prev_bytes) & _IS_PUNCTUATION.take(next_bytes)
    return split_mask


def _no_split_mask(content: np.ndarray) -> np.ndarray:
    return np.zeros(len(content), bool)
