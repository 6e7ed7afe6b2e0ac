import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from purchase_cadence.llm import embedding_duplicates as operator
from purchase_cadence.llm.embedding_duplicates import find_embedding_duplicates
from purchase_cadence.llm.index_fitting import IndexOptions
from purchase_cadence.llm.multi_index import MultiIndex, sample_at_cosine, l2_normalize
from purchase_cadence.llm.vector_codes import encode, may_reach_cosine
from tests.building import table
from tests.llm.corpora import smallest_reachable

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def embeddings(spark, rows, schema=SCHEMA):
    clashing_columns = {
        name: F.lit("extra")
        for name in ("id", "vector", "space", "copies", "links", "kept")
    }
    return table(spark, schema, rows).withColumns(clashing_columns)


def expected_adjacency_matrix(vectors, labels):
    unit_vectors = l2_normalize(vectors)
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


def test_traversal_visits_every_cell_once_by_ascending_distance():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(300, 9)))
    index = MultiIndex.fit(vectors, 6, rng)
    centroids = np.array(
        [np.append(first, second) for first in index.first for second in index.second]
    )
    expected = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(axis=1)
    assert (index.nearest_cells(vectors, 36) == expected).all()


def test_pairs_near_threshold_meet_target_recall_without_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(1500, 32)))
    vectors = np.vstack(
        [
            originals,
            *(sample_at_cosine(originals, cosine, rng) for cosine in (0.932, 0.928)),
        ]
    )
    vectors, labels = vectors.astype(np.float32), np.arange(len(vectors)) % 2
    result = find_embedding_duplicates(
        embeddings(spark, zip(range(len(labels)), vectors.tolist(), labels.tolist())),
        0.93,
    )
    n_links = np.array([row.n_links for row in sorted(result.groups.collect())])
    expected = expected_adjacency_matrix(vectors, labels)
    assert (n_links <= expected.sum(axis=1)).all()
    assert n_links.sum() >= 0.98 * expected.sum() > 2900
    assert result.recall >= 0.995
    assert result.n_probes < 80


@pytest.mark.parametrize("dimension", [2, 7, 64, 768])
def test_quantized_codes_prune_dissimilar_pairs_and_keep_pairs_at_threshold(dimension):
    rng = np.random.default_rng(dimension)
    light_tailed, heavy_tailed = (
        l2_normalize(rng.standard_t(dof, (300, dimension))) for dof in (99, 1)
    )
    for vectors in (light_tailed, heavy_tailed):
        code_pairs = zip(encode(vectors), encode(sample_at_cosine(vectors, 0.93, rng)))
        assert all(
            may_reach_cosine(left[None], right[None], 0.93)
            for left, right in code_pairs
        )
    assert not (
        may_reach_cosine(encode(light_tailed), encode(light_tailed), 0.93)
        & (light_tailed @ light_tailed.T < 0.5)
    ).any()


def test_indexes_by_dimension_and_shuffles_full_vectors_only_for_candidates(
    spark, monkeypatch
):
    input_dfs = []
    original_map_groups = operator.map_groups
    monkeypatch.setattr(
        operator,
        "map_groups",
        lambda *args: input_dfs.append(args[0]) or original_map_groups(*args),
    )
    rng, vectors = np.random.default_rng(4), []
    for size, leading_zeros in ((2500, 0), (1500, 48)):
        originals = l2_normalize(rng.normal(size=(size, 48)))
        with_duplicates = np.vstack(
            [originals, sample_at_cosine(originals[:20], 0.97, rng)]
        )
        vectors += np.pad(with_duplicates, [(0, 0), (leading_zeros, 0)]).tolist()
    embeddings_df = embeddings(
        spark, ((vec_id, vector, 0) for vec_id, vector in enumerate(vectors))
    )
    result = find_embedding_duplicates(embeddings_df, 0.93, IndexOptions(tile_rows=4))
    assert result.groups.where("n_links = 1").count() == 80
    # Duplicate pairs are so rare here that the query sample must expand to all rows.
    assert (result.recall, result.n_checked_links) == (1, 80)
    codes_df, full_vectors_df = input_dfs
    assert codes_df.select("tile").distinct().count() > 9
    assert "vector" not in codes_df.columns
    assert full_vectors_df.select("id").distinct().count() < 100


def test_recall_is_none_without_duplicate_pairs(spark):
    vectors = np.random.default_rng(5).normal(size=(600, 32)).tolist()
    result = find_embedding_duplicates(
        embeddings(
            spark, ((vec_id, vector, 0) for vec_id, vector in enumerate(vectors))
        ),
        0.93,
    )
    assert (result.recall, result.n_checked_links) == (None, 0)


def test_skewed_cells_and_exact_duplicates_match_brute_force_with_small_tiles(
    spark, either_plan
):
    rng = np.random.default_rng(2)
    centroids = l2_normalize(rng.normal(size=(40, 16)))
    assigned_centroids = centroids[
        np.append(np.zeros(200, int), rng.integers(0, 40, 300))
    ]
    vectors = np.vstack(
        [
            sample_at_cosine(assigned_centroids, 0.995, rng)
            * rng.uniform(0.1, 9, (500, 1)),
            *[centroids[0]] * 100,
        ]
    )
    vectors = vectors.astype(np.float32)
    labels = rng.integers(0, 2, 600)
    embeddings_df = embeddings(
        spark, zip(range(600), vectors.tolist(), labels.tolist())
    )
    groups_df = find_embedding_duplicates(
        embeddings_df, 0.93, IndexOptions(target_recall=1, tile_rows=12)
    ).groups
    adjacency = expected_adjacency_matrix(vectors, labels)
    roots = smallest_reachable(range(600), np.argwhere(adjacency).tolist())
    assert sorted(groups_df.collect()) == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_dense_cluster_skips_pairwise_comparison_and_keeps_outlier_links(
    spark, monkeypatch
):
    tile_row_counts = []
    original_map_groups = operator.map_groups
    monkeypatch.setattr(
        operator,
        "map_groups",
        lambda *args: tile_row_counts.append(args[0].count())
        or original_map_groups(*args),
    )
    rng = np.random.default_rng(3)
    centroid = l2_normalize(rng.normal(size=(1, 16)))
    samples = [
        sample_at_cosine(centroid.repeat(size, axis=0), cosine, rng)
        for size, cosine in ((3000, 0.995), (6, 0.94))
    ]
    vectors = np.vstack(samples).astype(np.float32)
    embeddings_df = embeddings(
        spark, ((vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist()))
    )
    groups_df = find_embedding_duplicates(
        embeddings_df, 0.93, IndexOptions(target_recall=1, cell_rows=3000, tile_rows=20)
    ).groups
    assert [
        row.n_links for row in sorted(groups_df.collect())
    ] == expected_adjacency_matrix(vectors, np.zeros(3006)).sum(axis=1).tolist()
    assert sum(tile_row_counts) < 6 * len(vectors)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *((vec_id, vector, "a") for vec_id, vector in enumerate(invalid_vectors * 2)),
        *((vec_id, [1.0, 1.0], None) for vec_id in (20, 21)),
        *[(30, [1.0, 1.0], "a")] * 2,
        (31, [1e300, 1.1e300], "a"),
        (32, [1e-300, 1e-300], "a"),
        (33, [1.0, 1.0], "b"),
        (34, [1.0, 1.0, 0.0], "a"),
        (35, [2.0, 2.0, 0.1], "a"),
        (None, [1.0, 1.0], "a"),
    ]
    embeddings_df = embeddings(
        spark, rows, "vec_id bigint, embedding array<double>, label string"
    )
    singleton_rows = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 21, 33)]
    linked_rows = [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
        (34, 1, 34, True),
        (35, 1, 34, False),
    ]
    assert sorted(
        find_embedding_duplicates(embeddings_df, 0.93).groups.collect()
    ) == sorted(singleton_rows + linked_rows)


def test_compares_all_vectors_without_label_column(spark):
    embeddings_df = embeddings(spark, [(1, [2.0], 0), (2, [3.0], 1), (3, [-1.0], None)])
    groups_df = find_embedding_duplicates(embeddings_df, 0.93, label_col=None).groups
    assert sorted(groups_df.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]
