import random
import re
from itertools import pairwise

import pytest

from purchase_cadence.llm.license_notices import PHRASES, TEMPLATES
from purchase_cadence.llm.licenses import scan_licenses
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import documents, ascii_lower, edge_case_rows, random_text


def expected_scan_row(doc_id, text, phrases=PHRASES, templates=TEMPLATES, percent=80):
    """Compute the expected row by brute force, checking each phrase at every offset and each template in every window."""

    def tokenize(value):
        return re.findall(r"[a-z0-9\x80-\U0010ffff]+", ascii_lower(value))

    def get_ngrams(tokens):
        return {*tokens, *pairwise(tokens)}

    words = tokenize(text)
    phrase_matches = [
        (start, label)
        for phrase, label in zip(map(tokenize, phrases), phrases.values())
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    template_matches = []
    for template, label in templates.items():
        template_ngrams, window_size = get_ngrams(tokenize(template)), min(
            2**n for n in range(9) if 2**n >= 1.25 * len(tokenize(template))
        )
        required_ngrams = set().union(
            *(
                get_ngrams(tokenize(part))
                for part in re.findall(r"\[([^]]*)]", template)
            )
        )
        for start in (
            start for start, word in enumerate(words) if word in template_ngrams
        ):
            shared_ngrams = template_ngrams & get_ngrams(
                words[start : start + window_size]
            )
            if required_ngrams <= shared_ngrams and 100 * len(
                shared_ngrams
            ) >= percent * len(template_ngrams):
                template_matches.append(
                    (len(shared_ngrams) / len(template_ngrams), label)
                )
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_base": len(phrase_matches),
        "first_word": min(phrase_matches)[0] if phrase_matches else None,
        "last_word": max(phrase_matches)[0] if phrase_matches else None,
        "base_labels": ",".join(sorted({label for _, label in phrase_matches})),
        "labels": ",".join(
            sorted({label for _, label in phrase_matches + template_matches})
        ),
        "score": 1.0 if phrase_matches else max(template_matches, default=[0.0])[0],
    }


def test_detects_license_names_and_reworded_notices_among_edge_case_rows(spark):
    filler = random_text(random.Random(0), 5000)
    texts = [
        f"{filler} Licensed under CC BY-NC 4.0; see the MIT_license, cc  by\ncc by.",
        "# Permission is hereby granted, free of charge, to anyone\n# obtaining any copy of this software and a set\n"
        "# of associated documentation files",
        "GNU General Public",
        "submit license, apache licensed, mİt license, écc by",
        "gnu general public license",
    ]
    rows = [*edge_case_rows(), *enumerate(texts, 200)]
    actual_df = scan_licenses(documents(spark, rows))
    assert_same_rows(actual_df, [expected_scan_row(*row) for row in rows])
    labels = [
        (row.n_base, row.labels)
        for row in sorted(actual_df.where("doc_id BETWEEN 200 AND 299").collect())
    ]
    assert labels == [
        (4, "cc-by,cc-by-nc,mit"),
        (0, "mit"),
        (0, ""),
        (0, ""),
        (1, "gpl"),
    ]
    assert "Python" not in get_physical_plan(actual_df)


def test_ignores_prose_and_distinguishes_related_licenses(spark):
    notice = (
        "This {} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {} Public\n"
        " * License as published by the Free Software Foundation; either version 3 of the License"
    )
    expected_labels = {
        "All the tables were reserved, so we sat outside and talked about human rights.": "",
        "The 250 cc bike, built by a small firm in Raleigh, NC, sold well.": "",
        "Rights reserved: all of them.": "",
        "Licensed under the Educational Community License, Version 2.0.": "",
        "Licensed under the Apache License, Version 1.1.": "apache",
        "(c) 2024. ALL RIGHTS\nRESERVED": "all-rights-reserved",
        notice.format("program", "Affero General"): "agpl",
        notice.format("library", "Lesser General"): "lgpl",
        notice.format("tool", "General"): "gpl",
    }
    actual = sorted(
        scan_licenses(documents(spark, enumerate(expected_labels))).collect()
    )
    assert [row.labels for row in actual] == list(expected_labels.values())
    assert [row.score > 0 for row in actual] == list(
        map(bool, expected_labels.values())
    )


def test_handles_long_text_of_only_template_words(spark):
    (row,) = scan_licenses(
        documents(spark, [(1, "of the " * 100_000 + "all rights reserved")])
    ).collect()
    assert (row.n_words, row.labels) == (200_003, "all-rights-reserved")


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_prefilters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(60)]
    weights = [1 / rank for rank in range(1, 61)]
    templates = {
        " ".join(rng.sample(vocabulary[:40], size)): f"size {size}"
        for size in range(1, 13)
    }
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, weights, k=doc_id % 70)))
        for doc_id in range(400)
    ]
    expected = [
        expected_scan_row(*row, {"w0 w0": "twice"}, templates, percent) for row in rows
    ]
    assert len({row["labels"] for row in expected}) > 3
    assert_same_rows(
        scan_licenses(documents(spark, rows), {"w0 w0": "twice"}, templates, percent),
        expected,
    )


def test_allows_no_patterns_but_rejects_phrases_without_words(spark):
    docs = documents(spark, [(1, "mit license")])
    assert_same_rows(
        scan_licenses(docs, {}, {}), [expected_scan_row(1, "mit license", {}, {})]
    )
    with pytest.raises(ValueError, match="at least one word"):
        scan_licenses(docs, {"...": "dots"})
