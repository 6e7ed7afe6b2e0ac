import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from purchase_cadence.llm import near_duplicates
from purchase_cadence.llm.arrays import mix64
from purchase_cadence.llm.near_duplicates import (
    SimilarityOptions,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from purchase_cadence.llm.sketches import EMPTY_BIN, compute_similarity_sketches
from tests.llm.corpora import (
    min_text_by_id,
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    shingles,
    smallest_reachable,
)


def expected_groups(rows, percent):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in min_text_by_id(rows).items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (n_shared := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * n_shared
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
    ]
    return [
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in smallest_reachable(shingle_sets, edges).items()
    ]


@pytest.fixture(scope="module")
def crowded_rows():
    """Generate exact duplicates, a near-threshold cluster, a chain of edits, and texts sharing only a long passage."""
    rng = random.Random(1)
    base_text = random_text(rng, 130)
    passage = random_text(rng, 80)
    chain = [random_text(rng, 150)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        *[random_text(rng, 40)] * 60,
        *(replace_random_words(rng, base_text, rng.randint(1, 3)) for _ in range(90)),
        *chain,
        *(f"{passage} {random_text(rng, rng.randint(4, 25))}" for _ in range(50)),
        *(random_text(rng, 60) for _ in range(30)),
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize("size", [1, 3, 40, 5000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    """Both sets have `size` shared and `size` unique elements, giving a Jaccard similarity of 1/3."""
    left_only, shared, right_only = np.split(
        mix64(np.arange(200 * 3 * size)).reshape(200, -1), 3, axis=1
    )
    left_sketches, right_sketches = (
        compute_similarity_sketches(
            np.hstack([shared, unique]).ravel(), np.full(200, 2 * size), 128
        )
        for unique in (left_only, right_only)
    )
    estimates = (left_sketches == right_sketches).mean(axis=1)
    assert not (left_sketches == EMPTY_BIN).any()
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.std() < 1.15 * np.sqrt(2 / 9 / 128)


def test_sketch_is_independent_of_other_sets_in_batch():
    elements = mix64(np.arange(1003))
    batch_sketches = compute_similarity_sketches(elements, np.array([1000, 0, 3]), 64)
    assert (
        batch_sketches[2]
        == compute_similarity_sketches(elements[1000:], np.array([3]), 64)
    ).all()
    assert (batch_sketches[1] == EMPTY_BIN).all()


@pytest.mark.parametrize(
    "similarity",
    [SimilarityOptions(85), SimilarityOptions(80, block_documents=6)],
    ids=["whole", "in blocks"],
)
def test_groups_match_all_pairs_comparison(spark, crowded_rows, similarity):
    groups_df = find_near_duplicate_groups(documents(spark, crowded_rows), similarity)
    assert sorted(groups_df.collect()) == expected_groups(
        crowded_rows, similarity.percent
    )


def test_links_pair_at_threshold_but_not_just_below(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 85)),
        (3, make_text("b", 1000)),
        (4, make_text("b", 849)),
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityOptions(85)
    )
    assert [row.component_id for row in sorted(groups_df.collect())] == [1, 1, 3, 4]


@pytest.mark.parametrize("kind", ["near copies", "common passage"])
def test_skewed_bucket_is_verified_in_small_tiles_with_linear_work(
    spark, monkeypatch, kind
):
    tile_sizes = []
    original_verified_links = near_duplicates._verified_links

    def record_tile_sizes(tiles_df, *args):
        tile_sizes.extend(
            Counter(
                tile for tile, _ in set(tiles_df.select("tile", "doc_id").collect())
            ).values()
        )
        return original_verified_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", record_tile_sizes)
    rng = random.Random(2)
    base_text = random_text(rng, 200)
    texts = [
        (
            replace_random_words(rng, base_text, 1)
            if kind == "near copies"
            else f"{base_text} {random_text(rng, 35)}"
        )
        for _ in range(1500)
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), SimilarityOptions(block_documents=50)
    )
    assert len({row.component_id for row in groups_df.collect()}) == (
        1 if kind == "near copies" else 1500
    )
    assert max(tile_sizes) < 150
    assert 1400 < sum(tile_sizes) < 2500


def test_handles_edge_case_rows(spark, either_plan):
    assert sorted(
        find_near_duplicate_groups(documents(spark, edge_case_rows())).collect()
    ) == expected_groups(edge_case_rows(), 80)


def test_deduplication_keeps_one_row_per_group_and_all_null_id_rows(spark):
    docs = documents(spark, edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    expected_ids = [
        doc_id
        for doc_id, *_, is_kept in expected_groups(edge_case_rows(), 80)
        if is_kept
    ]
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [*expected_ids, None, None]
    )
