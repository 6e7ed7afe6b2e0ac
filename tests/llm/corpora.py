"""Synthetic test corpora and pure-Python reference implementations for validating the operators."""

import random
import re
import string
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from purchase_cadence.llm.tokenizing import resolve_tokenizer_path
from tests.building import table

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vé", "ño", "zi", "bar", "ex", "qua")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "two  WORDS\n",
    "É é ß İ K 茶器 🙂 no break wide　space nul\x00byte",
    "again " * 40,
    "x" * 3000,
]
# Column names that the operators also use internally.
CLASHING_NAMES = (
    *(
        "row",
        "key",
        "digest",
        "score",
        "kept",
        "block",
        "bucket",
        "item",
        "bin",
        "size",
        "count",
        "label",
        "words",
    ),
    *(
        "number",
        "place",
        "content",
        "_salt",
        "_root",
        "_partition",
        "_right_key",
        "dotted.name",
    ),
)


def random_text(
    rng: random.Random, n_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def edge_case_rows() -> list[tuple]:
    """Return rows covering `EDGE_CASE_TEXTS`, a very long text, a duplicate row, an ID with two texts, and two null IDs."""
    rng = random.Random(0)
    duplicate_row = (100, random_text(rng, 30))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**63), random_text(rng, 40_000)),
        duplicate_row,
        duplicate_row,
    ]
    return [
        *rows,
        (2**63 - 1, "b second text"),
        (2**63 - 1, "a first text"),
        (None, random_text(rng, 9)),
        (None, None),
    ]


def min_text_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Return the minimum text per non-null ID, matching how operators keyed by ID deduplicate rows."""
    sorted_rows = sorted(
        ((doc_id, text or "") for doc_id, text in rows if doc_id is not None),
        reverse=True,
    )
    return dict(sorted(dict(sorted_rows).items()))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, plus `CLASHING_NAMES` columns to expose name collisions."""
    docs = table(spark, "doc_id bigint, text string", rows)
    return docs.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def token_ids(name: str, text: str | None, eos_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]
