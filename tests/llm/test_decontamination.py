import random

import pyarrow as pa
import pytest
import regex

from purchase_cadence.llm import decontamination
from purchase_cadence.llm.decontamination import (
    ContainmentOptions,
    drop_contaminated,
    find_contamination,
)
from purchase_cadence.llm.words import strip_punctuation
from tests.building import table
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    shingles,
)

ITEM_SCHEMA = "item_id bigint, text string"


def plain(text):
    """Normalize text to lowercase words of letters, digits and marks, treating each Han character as a word."""
    return " ".join(
        regex.findall(r"(?V1)\p{Han}|[[\pL\pN\pM]--\p{Han}]+", (text or "").lower())
    )


def expected_rows(rows, items, percent=50):
    normalized_items = [
        (item_id, plain(text), len(plain(text).split()))
        for item_id, text in items
        if plain(text)
    ]
    item_shingles = [
        (item_id, shingles(text, n_words if n_words in (3, 4) else 5))
        for item_id, text, n_words in normalized_items
    ]
    for doc_id, text in rows:
        doc_shingles = set().union(
            *(shingles(plain(text), width) for width in (3, 4, 5))
        )
        overlaps = [
            (item_id, len(doc_shingles & shingle_set), len(shingle_set))
            for item_id, shingle_set in item_shingles
        ]
        matches = [
            (n_shared / size, item_id)
            for item_id, n_shared, size in overlaps
            if 100 * n_shared >= percent * size
        ]
        item_ids = sorted(
            {item_id for _, item_id in matches},
            key=lambda item_id: (item_id is not None, item_id),
        )
        yield {
            "doc_id": doc_id,
            "contaminated": bool(matches),
            "n_items": len(item_ids),
            "item_ids": item_ids,
            "containment": max(
                (containment for containment, _ in matches), default=0.0
            ),
        }


@pytest.mark.parametrize("percent", [50, 80])
def test_exact_edited_truncated_and_split_items_match_reference(spark, percent):
    rng = random.Random(percent)
    items = [
        (size, random_text(rng, size)) for size in (*range(3, 40), 67, 68, 69, 300)
    ]
    texts = [
        " ".join(text for _, text in items),
        f"{random_text(rng, 30_000)} {items[8][1].upper()}",
    ]
    for size, item in items:
        words = item.split()
        filler = random_text(rng, rng.randint(0, 300))
        texts += [
            f"{filler}\n{item} {filler}",
            f"{replace_random_words(rng, item, 1 + size // 20)} {filler}",
            f"{filler} {' '.join(words[: 4 + (size - 4) * percent // 100])}",
            f"{' '.join(words[size // 2 :])} {filler} {' '.join(words[: size // 2])}",
            filler,
        ]
    rows = list(enumerate(texts))
    actual_df = find_contamination(
        documents(spark, rows),
        table(spark, ITEM_SCHEMA, items),
        ContainmentOptions(percent),
    )
    assert_same_rows(actual_df, list(expected_rows(rows, items, percent)))


def test_common_prefix_does_not_inflate_candidates_or_hide_matches(spark, monkeypatch):
    rng = random.Random(0)
    prefix = "Which of the following statements is true?"
    questions = [random_text(rng, rng.randint(4, 60)) for _ in range(1000)]
    items = [
        (item_id, f"{prefix} {question}") for item_id, question in enumerate(questions)
    ]
    # In the first 100 documents, the prefix plus a partial question just meets the threshold or falls one word short.
    excerpts = [
        " ".join(words[: len(words) // 2 - 1 - i % 2])
        for i, words in enumerate(map(str.split, questions))
    ]
    rows = [
        (i, f"{random_text(rng, 30)} {prefix} {excerpts[i] * (i < 100)} none {i}")
        for i in range(1000)
    ]
    candidate_dfs = []
    original_candidates = decontamination._candidates
    monkeypatch.setattr(
        decontamination,
        "_candidates",
        lambda *args: candidate_dfs.append(original_candidates(*args))
        or candidate_dfs[0],
    )

    actual_df = find_contamination(
        documents(spark, rows), table(spark, ITEM_SCHEMA, items)
    )
    expected = list(expected_rows(rows, items))
    assert sum(row["contaminated"] for row in expected) >= 50
    assert_same_rows(actual_df, expected)
    assert candidate_dfs[0].count() < len(rows) / 4


def test_detects_short_quoted_and_unsegmented_items_in_long_texts(spark):
    # Synthetic test data.
    chinese = "如果一个正方形的边长增加一倍那么它的面积会变成多少倍"
    items = [
        "Who wrote Moby Dick?",
        chinese,
        "What is the capital of South Australia?",
        "Yes",
        "Élan à Évian",
    ]
    passages = [
        "who wrote MOBY DICK",
        f"老师问道{chinese}。大家都不知道",
        "She asked: “What is the capital of South Australia?”",
        "Yes, but who wrote about Moby Dick?",
        "(élan à évian)",
    ]
    filler = random_text(random.Random(0), 3000)
    docs = documents(
        spark, enumerate(f"{filler} {passage} {filler}" for passage in passages)
    )
    actual = sorted(
        find_contamination(docs, table(spark, ITEM_SCHEMA, enumerate(items))).collect()
    )
    assert [row.item_ids for row in actual] == [[0], [1], [2], [], [4]]


def test_invalid_utf8_bytes_act_as_word_separators():
    corrupted = pa.array([b"A\xffb-c"]).view(pa.string())
    assert strip_punctuation(corrupted).to_pylist() == ["a b c"]


def test_handles_edge_case_documents_and_items(spark, either_plan):
    rows = edge_case_rows()
    duplicate_text = dict(rows)[100]
    null_id_text = rows[-2][1]
    items = [
        (1, None),
        (2, ""),
        (3, "two words"),
        (4, "again"),
        (5, duplicate_text),
        (5, duplicate_text),
        (None, null_id_text),
    ]
    docs = documents(spark, rows)
    benchmark_df = table(spark, ITEM_SCHEMA, items)
    expected = list(expected_rows(rows, items))
    assert [row["doc_id"] for row in expected if row["contaminated"]] == [
        4,
        5,
        100,
        100,
        None,
    ]
    assert_same_rows(find_contamination(docs, benchmark_df), expected)
    clean_rows = [
        row for row, result in zip(rows, expected) if not result["contaminated"]
    ]
    assert_same_rows(
        drop_contaminated(docs, benchmark_df), documents(spark, clean_rows)
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs = documents(spark, edge_case_rows())
    assert_same_rows(drop_contaminated(docs, table(spark, ITEM_SCHEMA, [])), docs)
