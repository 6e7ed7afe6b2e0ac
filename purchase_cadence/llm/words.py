"""Word tokenisation and shingling for a chunk of texts, using flat arrays.

A word is a run of characters other than ASCII whitespace, with A-Z lower-cased. A shingle is `width` consecutive
words. A shorter text has a single shingle containing all its words, and a text without words has none.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from purchase_cadence.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    bounds,
    from_binary_array,
    mix64,
    row_sums,
    run_start_mask,
    concat_ranges,
)

WORD = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
# Matches a character from a script that is written without spaces.
UNSPACED_SCRIPT_CHAR = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_ASCII_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: text `i` has `lengths[i]` words, stored in `codes` as indices into `distinct`."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    lengths: np.ndarray


def strip_punctuation(texts: pa.Array) -> pa.Array:
    """Lower-case the texts and replace everything except letters, digits and combining marks with spaces.

    Each `UNSPACED_SCRIPT_CHAR` match becomes a separate word. Texts must not be null.
    """
    content, lengths = from_binary_array(texts)
    cleaned_bytes = to_binary_array(
        np.frombuffer(content.tobytes().translate(_ASCII_NON_ALNUM_TO_SPACE), np.uint8),
        lengths,
    )
    try:
        decoded = cleaned_bytes.cast(texts.type)
    except pa.ArrowInvalid:
        decoded = pa.array(
            [text.decode(errors="replace") for text in cleaned_bytes.to_pylist()],
            texts.type,
        )
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(decoded), r"[^ \pL\pN\pM]+", " "
    )
    return pc.replace_substring_regex(normalised, UNSPACED_SCRIPT_CHAR, r" \0 ")


def split_words_verbatim(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts in their original case, and the word count per text. Null texts have no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), word_lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split the texts into dictionary-encoded words, with A-Z lower-cased. Null texts have no words."""
    words, lengths = split_words_verbatim(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    return EncodedWords(
        encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy(), lengths
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit shingle hashes in text order, and the shingle count per text. Hashes are stable across tasks."""
    words = split_words(texts)
    padded, starts, lengths = _pad_for_shingling(words, width)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, [*words.distinct.to_pylist(), b""]), np.uint64
    )[padded]
    rolling_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        rolling_hashes *= np.uint64(GOLDEN_GAMMA)
        rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]
    return mix64(rolling_hashes[starts]), lengths


def exact_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as integer ids, and their count per text.

    The ids are collision-free: within one call, two ids are equal if and only if their shingles are.
    """
    padded, starts, lengths = _pad_for_shingling(split_words(texts), width)
    windows = np.stack([padded[starts + offset] for offset in range(width)], axis=1)
    shingles = pa.Array.from_buffers(
        pa.binary(width * padded.itemsize), len(starts), [None, pa.py_buffer(windows)]
    )
    return distinct_per_row(shingles.dictionary_encode().indices.to_numpy(), lengths)


def distinct_per_row(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, and their count per row."""
    values, offsets = values.copy(), bounds(lengths)
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = run_start_mask(values)
    is_first[offsets[:-1][lengths > 0]] = True
    return values[is_first], row_sums(is_first, lengths)


def _pad_for_shingling(
    words: EncodedWords, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word codes padded after each text, the shingle start offsets, and the shingle count per text."""
    offsets = bounds(words.lengths + width - 1)
    padded = np.full(offsets[-1], len(words.distinct), np.int32)
    padded[concat_ranges(offsets[:-1], words.lengths)] = words.codes
    lengths = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return padded, concat_ranges(offsets[:-1], lengths), lengths
