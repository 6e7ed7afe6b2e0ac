"""Fits one inverted multi-index per vector dimension and tunes the number of cells to probe.

The probe count is tuned to the target recall, first on synthetic pairs at the similarity threshold, then on
ground-truth edges from a brute-force search of all rows for a sample of queries.
"""

import logging
import math
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_cadence.llm.corpus import Columns, map_partitions
from purchase_cadence.llm.multi_index import (
    ROWS_PER_STEP,
    MultiIndex,
    sample_at_cosine,
    l2_normalize,
)

log = logging.getLogger(__name__)

SAMPLE_ROWS_PER_CENTROID = 16
MIN_SAMPLED_CLUSTER_SIZE = 8
NO_DENSE_CLUSTER = -1
ROUNDING_MARGIN = 1e-9
# The query count starts at FIRST_QUERIES and grows geometrically until there are enough edges to estimate recall.
FIRST_QUERIES = 512
QUERY_GROWTH = 4
ENOUGH_LINKS = 200
ROWS_PER_COMPARISON = 512


@dataclass(frozen=True)
class IndexOptions:
    """Options for fitting and searching the index.

    Attributes:
        target_recall: fraction of true edges to find. Also applies to edges exactly at the threshold.
        sample_rows: maximum number of vectors sampled to fit the codebooks. All vectors are still indexed.
        recall_queries: maximum number of sampled vectors per dimension used as brute-force queries to measure recall.
        cell_rows: target average number of vectors per cell for the largest label. Defaults to the cube root of that
            label's vector count, which balances the cost of selecting cells against the cost of scanning them.
        tile_rows: approximate number of indexed vectors that a task holds at a time. Does not affect the result.
    """

    target_recall: float = 0.995
    sample_rows: int = 32_768
    recall_queries: int = 8192
    cell_rows: int | None = None
    tile_rows: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class SearchPlan:
    """Fitted index and search parameters for vectors of a given dimension.

    Attributes:
        cell_rows: average number of vectors per cell for the largest label.
        crowd_centres: dense cluster centroids. Membership requires a cosine similarity of at least `crowd_cosine`.
        n_links, n_found: number of brute-force edges for the sampled queries, and how many of them the index finds.
    """

    index: MultiIndex
    n_probes: int
    cell_rows: float
    crowd_centres: np.ndarray
    crowd_cosine: float
    n_links: int = 0
    n_found: int = 0

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cells that each vector probes, starting with the one it is indexed in."""
        return self.index.nearest_cells(unit_vectors, self.n_probes)

    def crowds(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's dense cluster id, or `NO_DENSE_CLUSTER`."""
        if not len(self.crowd_centres):
            return np.full(len(unit_vectors), NO_DENSE_CLUSTER)
        in_cluster = unit_vectors @ self.crowd_centres.T >= self.crowd_cosine
        return np.where(
            in_cluster.any(axis=1), in_cluster.argmax(axis=1), NO_DENSE_CLUSTER
        )


def fit_search_plans(
    distinct: DataFrame, sizes: DataFrame, min_cosine: float, options: IndexOptions
) -> dict[int, SearchPlan]:
    """Fit a search plan for each vector dimension.

    `distinct` has `id`, `space` and `vector` columns, and `sizes` has the `dimension` and `size` of each space.
    """
    dim_stats = sizes.groupBy("dimension").agg(F.sum("size"), F.max("size")).collect()
    sample = _sample(
        distinct, {dim: n_rows for dim, n_rows, _ in dim_stats}, options.sample_rows
    )
    samples = {
        vectors.shape[1]: (part, vectors)
        for batch in sample.to_batches()
        for part, vectors in group_by_dimension(batch)
    }
    plans = {
        dim: _fit_search_plan(
            samples[dim][1] if dim in samples else np.eye(1, dim),
            max_space_size,
            min_cosine,
            options,
        )
        for dim, _, max_space_size in dim_stats
    }

    # Plans that probe every cell are exhaustive and need no recall check.
    pending_queries = {
        dim: FIRST_QUERIES
        for dim, plan in plans.items()
        if plan.n_probes < plan.index.n_cells
    }
    while pending_queries:
        query_pool = {
            dim: samples[dim][0][: options.recall_queries] for dim in pending_queries
        }
        counts = _count_recalled_edges(
            distinct,
            {d: query_pool[d][: pending_queries[d]] for d in pending_queries},
            plans,
            min_cosine,
        )
        for dim, n_found, n_edges in counts:
            plan = plans[dim] = replace(plans[dim], n_links=n_edges, n_found=n_found)
            if n_found < options.target_recall * n_edges:
                plans[dim] = replace(
                    plan, n_probes=min(2 * plan.n_probes, plan.index.n_cells)
                )
            elif n_edges < ENOUGH_LINKS and pending_queries[dim] < len(query_pool[dim]):
                pending_queries[dim] *= QUERY_GROWTH
            else:
                log.info(
                    "Length %d: %d probes find %d of %d sampled links.",
                    dim,
                    plan.n_probes,
                    n_found,
                    n_edges,
                )
                del pending_queries[dim]
    return plans


def group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows for each vector dimension, along with a matrix of their L2-normalized vectors."""
    dims = batch["vector"].value_lengths().to_numpy()
    for dim in np.unique(dims):
        part = batch.filter(dims == dim)
        yield part, l2_normalize(part["vector"].flatten().to_numpy().reshape(-1, dim))


def _sample(distinct: DataFrame, n_rows: Mapping[int, int], limit: int) -> pa.Table:
    """Deterministically sample up to `limit` rows. Each dimension contributes an equal quota or all of its rows."""
    quota = bisect_right(
        range(1, limit + 1),
        limit,
        key=lambda cap: sum(min(n, cap) for n in n_rows.values()),
    )
    dims, counts = (
        F.lit(list(values)).cast("array<long>") for values in (n_rows, n_rows.values())
    )
    sample_key = F.pmod(
        F.xxhash64("id"), F.map_from_arrays(dims, counts)[F.size("vector")]
    )
    sampled = distinct.where(sample_key < quota).orderBy(sample_key, "id").limit(limit)
    return sampled.select("id", "space", "vector").toArrow().combine_chunks()


def _fit_search_plan(
    unit_vectors: np.ndarray,
    max_space_size: int,
    min_cosine: float,
    options: IndexOptions,
) -> SearchPlan:
    rng = np.random.default_rng(options.seed)
    n_cells = int(max_space_size / (options.cell_rows or math.cbrt(max_space_size)))
    index = MultiIndex.fit(
        unit_vectors,
        min(math.isqrt(n_cells), len(unit_vectors) // SAMPLE_ROWS_PER_CENTROID) + 1,
        rng,
    )
    subsample = unit_vectors[:ROWS_PER_STEP]
    n_probes = index.probes_needed(
        subsample, sample_at_cosine(subsample, min_cosine, rng), options.target_recall
    )
    min_cluster_size = max(
        MIN_SAMPLED_CLUSTER_SIZE,
        options.tile_rows * len(subsample) / max(max_space_size, len(unit_vectors)),
    )
    cluster_cosine = math.sqrt((1 + min_cosine) / 2) + ROUNDING_MARGIN
    centroids = _find_dense_cluster_centroids(subsample, min_cosine, min_cluster_size)
    return SearchPlan(
        index, n_probes, max_space_size / index.n_cells, centroids, cluster_cosine
    )


def _find_dense_cluster_centroids(
    vectors: np.ndarray, min_cosine: float, min_size: float
) -> np.ndarray:
    """Greedily find clusters of at least `min_size` vectors adjacent to one member, and return their unit centroids."""
    adjacency = vectors @ vectors.T >= min_cosine
    centroids = [vectors[:0]]
    while (sizes := adjacency.sum(axis=1)).max() >= min_size:
        in_cluster = adjacency[sizes.argmax()].copy()
        centroids.append(vectors[in_cluster].mean(axis=0))
        adjacency[in_cluster] = adjacency[:, in_cluster] = False
    return l2_normalize(np.vstack(centroids))


def _count_recalled_edges(
    distinct: DataFrame,
    queries: Mapping[int, pa.RecordBatch],
    plans: Mapping[int, SearchPlan],
    min_cosine: float,
) -> list[tuple[int, int, int]]:
    """Compare the queries with all rows in blocks, and return (dimension, edges found by the index, total edges)."""
    query_data = {}
    for dim, batch in queries.items():
        ((_, unit_vectors),) = group_by_dimension(batch)
        query_keys = batch["id"].to_numpy(), batch["space"].to_numpy(
            zero_copy_only=False
        )
        query_data[dim] = (
            plans[dim],
            *query_keys,
            unit_vectors,
            plans[dim].cells(unit_vectors),
        )
    query_data_bc = distinct.sparkSession.sparkContext.broadcast(query_data)

    def count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        block_size = ROWS_PER_COMPARISON
        blocks = (
            batch[start : start + block_size]
            for batch in batches
            for start in range(0, len(batch), block_size)
        )
        for part, unit_vectors in (
            part for block in blocks for part in group_by_dimension(block)
        ):
            plan, query_ids, query_spaces, query_vectors, query_cells = (
                query_data_bc.value[unit_vectors.shape[1]]
            )
            ids, spaces = (
                part[name].to_numpy(zero_copy_only=False) for name in ("id", "space")
            )
            row, query = np.divmod(
                np.flatnonzero(unit_vectors @ query_vectors.T >= min_cosine),
                len(query_vectors),
            )
            is_edge = (spaces[row] == query_spaces[query]) & (
                ids[row] != query_ids[query]
            )
            (neighbours, row), query = (
                np.unique(row[is_edge], return_inverse=True),
                query[is_edge],
            )
            cells = plan.cells(unit_vectors[neighbours])
            is_recalled = np.zeros(len(row), bool)
            for row_probes, query_probes in zip(cells.T, query_cells.T):
                is_recalled |= (row_probes[row] == query_cells[query, 0]) | (
                    query_probes[query] == cells[row, 0]
                )
                if is_recalled.all():
                    break
            yield {
                "length": [unit_vectors.shape[1]],
                "found": [is_recalled.sum()],
                "links": [len(is_recalled)],
            }

    comparable = distinct.where(F.size("vector").isin(*queries))
    counts = map_partitions(
        comparable, count_edges, "length long, found long, links long"
    )
    return counts.groupBy("length").agg(F.sum("found"), F.sum("links")).collect()
