"""Groups near-duplicate embeddings using inverted multi-index candidates verified by exact cosine similarity.

Each vector is indexed in its nearest cell (its home cell) and probes the nearest few (see `index_fitting`). Two vectors
with the same label are compared if either probes the other's home cell. The search has two stages. The first shuffles
only a compact quantized code, once per large region of nearby cells that the vector probes. The second shuffles the
full vector only to the cells where its code found a candidate match; most vectors have none.

Both stages split skewed regions into tiles of bounded size, which emit rows per vector rather than per pair. Exact
duplicates are searched only once. Dense clusters skip internal pairwise comparison: all vectors within half the
threshold angle of the centroid are linked by the triangle inequality, so they only need to be counted.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import require_columns, with_column_no_pushdown
from purchase_cadence.llm.arrays import (
    to_binary_array,
    bounds,
    from_binary_array,
    merge_roots,
    row_indices,
    run_start_mask,
)
from purchase_cadence.llm.components import connected_components, with_roots
from purchase_cadence.llm.corpus import (
    Columns,
    map_groups,
    map_partitions,
    deduplicate_by_id,
)
from purchase_cadence.llm.index_fitting import (
    NO_DENSE_CLUSTER,
    IndexOptions,
    SearchPlan,
    group_by_dimension,
    fit_search_plans,
)
from purchase_cadence.llm.multi_index import l2_normalize
from purchase_cadence.llm.vector_codes import encode, may_reach_cosine
from purchase_cadence.scaling.joins import SizedLookup, join_lookup
from purchase_cadence.scaling.workspace import materialize

PROBES_PER_INDEXED_ROW = 8
# Number of quantized entries that a first-stage region holds for each full vector in a tile.
QUANTIZED_ENTRIES_PER_ROW = 8192
# Codes shorter than this save almost nothing, because the per-row overhead is fixed.
MIN_QUANTIZED_ENTRIES = 64
RESIDENTS_PER_STEP, VISITORS_PER_STEP = 1024, 1024
PROBE_SCHEMA = "space string, region long, crowd long, filed boolean, id long, home long, code binary, cells binary"


@dataclass(frozen=True)
class EmbeddingDuplicates:
    """Result of a near-duplicate search.

    Attributes:
        n_probes: maximum number of cells probed per vector.
        recall: fraction of the `n_checked_links` brute-force edges that the index finds. None if there were no edges
            to check, or if every vector probed every cell.
    """

    groups: DataFrame
    n_probes: int
    recall: float | None
    n_checked_links: int


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float,
    options: IndexOptions = IndexOptions(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> EmbeddingDuplicates:
    """Link vectors of the same label and dimension whose double-precision cosine similarity is at least `min_cosine`.

    `groups` has one row per vector: `vec_id`, `n_links` (number of direct neighbours), `component_id` (smallest id in
    its connected component) and `kept`. A vector has no edges if its label is null, or if it is null, all zeros, or has
    a null or non-finite element. Ids are treated as keys: rows with a null id are dropped, and duplicate ids keep the
    smallest row by vector and label. Empty input produces no rows, and extra columns are ignored.
    With `label_col=None`, vectors are compared regardless of label.
    """
    require_columns(embeddings, filter(None, [id_col, vector_col, label_col]))
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1.")
    label = F.col(label_col) if label_col else F.lit(0)
    rows = embeddings.select(F.col(id_col).cast("long"), vector_col, label).toDF(
        "vec_id", "vector", "label"
    )
    rows = deduplicate_by_id(
        rows.where("vec_id IS NOT NULL"), "vec_id", "vector", "label"
    )
    members = materialize(_with_canonical_id(rows))
    distinct = members.where("vector IS NOT NULL").drop("vec_id")
    sizes = SizedLookup.of(
        distinct.groupBy("space", F.size("vector").alias("dimension")).agg(
            F.count("*").alias("size")
        )
    )
    plans = fit_search_plans(distinct, sizes.table, min_cosine, options)
    plans_bc = embeddings.sparkSession.sparkContext.broadcast(plans)

    candidates = materialize(
        join_lookup(
            distinct,
            _find_candidate_cells(distinct, sizes, plans_bc, min_cosine, options),
            ["id"],
        )
    )
    unclustered_fraction = (
        candidates.where(F.col("crowd") == NO_DENSE_CLUSTER).count() + 1
    ) / (distinct.count() + 1)
    cell_rows = unclustered_fraction * max(
        (plan.cell_rows for plan in plans.values()), default=1
    )
    edges = _find_tile_edges(candidates, min_cosine, options.tile_rows, cell_rows)
    if any(len(plan.crowd_centres) for plan in plans.values()):
        edges = edges.unionByName(_find_dense_cluster_edges(distinct, plans_bc))
    edges = materialize(edges)
    roots = connected_components(edges.selectExpr("id AS a", "root AS b"))

    degrees = edges.groupBy("id").agg(F.sum("links").alias("links"))
    with_degrees = join_lookup(
        members.select("vec_id", "id", "copies"), degrees, ["id"], "left"
    ).fillna({"links": 0})
    groups = with_roots(with_degrees, roots, "id", "component_id").selectExpr(
        "vec_id",
        "links + copies - 1 AS n_links",
        "component_id",
        "vec_id = component_id AS kept",
    )
    n_found = sum(plan.n_found for plan in plans.values())
    n_edges = sum(plan.n_links for plan in plans.values())
    n_probes = max((plan.n_probes for plan in plans.values()), default=0)
    return EmbeddingDuplicates(
        groups, n_probes, n_found / n_edges if n_edges else None, n_edges
    )


def _with_canonical_id(rows: DataFrame) -> DataFrame:
    """Map each `vec_id` to the smallest `id` among its exact duplicates, along with the number of `copies`.

    Duplicates are identified by a 128-bit hash. Only the canonical row keeps its `vector`.
    """
    with_space = with_column_no_pushdown(
        rows, "space", _blocking_key(F.col("vector"), F.col("label"))
    )
    hash_cols = {
        f"half_{half}": F.xxhash64(F.lit(half), "space", "vector") for half in range(2)
    }
    hashed = with_space.withColumns(hash_cols)
    by_hash = hashed.where("space IS NOT NULL").groupBy(*hash_cols)
    hash_counts = by_hash.agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    return join_lookup(
        hashed, hash_counts.where("n > 1"), list(hash_cols), "left"
    ).selectExpr(
        "vec_id",
        "coalesce(id, vec_id) AS id",
        "coalesce(n, 1) AS copies",
        "space",
        "IF(space IS NULL OR id != vec_id, NULL, vector) AS vector",
    )


def _blocking_key(vector: Column, label: Column) -> Column:
    """Build a blocking key from the dimension and label, or null if the vector is invalid or the label is null."""
    is_finite = F.forall(vector, lambda part: F.abs(part) < math.inf)
    return F.when(
        is_finite & F.exists(vector, lambda part: part != 0),
        F.concat(F.size(vector), F.lit(" "), label),
    )


def _find_candidate_cells(
    distinct: DataFrame,
    sizes: SizedLookup,
    plans_bc: Broadcast,
    min_cosine: float,
    options: IndexOptions,
) -> DataFrame:
    """Return the `id`, `crowd`, `home` cell and `cells` to search for each vector whose code has a candidate match."""
    region_rows = options.tile_rows * max(
        QUANTIZED_ENTRIES_PER_ROW // max([MIN_QUANTIZED_ENTRIES, *plans_bc.value]), 1
    )

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for part, unit_vectors in (
            part for batch in batches for part in group_by_dimension(batch)
        ):
            yield from _build_quantized_probes(
                part, unit_vectors, plans_bc.value[unit_vectors.shape[1]], region_rows
            )

    probes = map_partitions(
        join_lookup(distinct, sizes.select("space", "size"), ["space"]),
        build_probes,
        PROBE_SCHEMA,
    )
    tiles = _assign_tiles(probes, 3 * region_rows, 4 * region_rows)
    schema = "id long, crowd long, home long, cell long"
    hits = map_groups(
        tiles,
        ["tile"],
        lambda tile: _prefilter_tile(tile, plans_bc.value, min_cosine),
        schema,
    )
    cells = F.array_union(F.array("home"), F.collect_set("cell"))
    return hits.groupBy("id", "crowd", "home").agg(cells.alias("cells"))


def _build_quantized_probes(
    part: pa.RecordBatch, unit_vectors: np.ndarray, plan: SearchPlan, region_rows: int
) -> Iterator[Columns]:
    """Yield one index row (`filed`) per vector, plus one query row for each region in which it probes `cells`."""
    cells = plan.cells(unit_vectors)
    cluster_ids = plan.crowds(unit_vectors)
    codes = encode(unit_vectors)
    blocks_per_side = np.maximum(
        np.rint(np.sqrt(part["size"].to_numpy() / region_rows)), 1
    )
    regions = plan.index.regions(cells, blocks_per_side[:, None])
    for is_indexed, n_cells in ((True, 1), (False, plan.n_probes)):
        order = regions[:, :n_cells].argsort(axis=1)
        region, cell = (
            np.take_along_axis(values, order, axis=1).ravel()
            for values in (regions, cells)
        )
        starts = np.flatnonzero(
            run_start_mask(region) | (np.arange(len(region)) % n_cells == 0)
        )
        row = starts // n_cells
        yield {
            "space": part["space"].take(row),
            "region": region[starts],
            "crowd": cluster_ids[row],
            "filed": np.full(len(row), is_indexed),
            "id": part["id"].take(row),
            "home": cells[row, 0],
            "code": to_binary_array(
                codes[row].ravel(), np.full(len(row), codes.shape[1])
            ),
            "cells": to_binary_array(
                cell.astype(plan.index.cell_type), np.diff(starts, append=len(cell))
            ),
        }


def _prefilter_tile(
    tile: pa.Table, plans: Mapping[int, SearchPlan], min_cosine: float
) -> Columns:
    """Return one row per vector and cell with a candidate match in this tile."""
    is_indexed, ids, cluster_ids, home_cells = (
        tile[name].to_numpy() for name in ("filed", "id", "crowd", "home")
    )
    codes = from_binary_array(tile["code"].combine_chunks())[0].reshape(len(tile), -1)
    dimension = int(tile["space"][0].as_py().partition(" ")[0])
    cells, n_cells = from_binary_array(
        tile["cells"].combine_chunks(), plans[dimension].index.cell_type
    )
    parent_rows = row_indices(n_cells)
    offsets = bounds(n_cells)
    is_hit = np.zeros(len(cells), bool)
    for probes, index_rows in _iter_comparison_blocks(
        cells, ~is_indexed[parent_rows], home_cells, is_indexed
    ):
        query_rows = parent_rows[probes]
        is_candidate = may_reach_cosine(
            codes[query_rows], codes[index_rows], min_cosine
        )
        same_cell = np.flatnonzero(home_cells[query_rows] == home_cells[index_rows[0]])
        is_candidate[same_cell] &= ids[query_rows[same_cell], None] != ids[index_rows]
        has_candidate = is_candidate.any(axis=1)
        is_hit[probes[has_candidate]] = is_hit[
            offsets[index_rows[is_candidate[has_candidate].any(axis=0)]]
        ] = True
    row = parent_rows[is_hit]
    return {
        "id": ids[row],
        "crowd": cluster_ids[row],
        "home": home_cells[row],
        "cell": cells[is_hit].astype(np.int64),
    }


def _find_dense_cluster_edges(distinct: DataFrame, plans_bc: Broadcast) -> DataFrame:
    """Return each dense cluster member's `id`, its degree within the cluster (`links`) and the cluster's `root` id."""

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for part, unit_vectors in (
            part for batch in batches for part in group_by_dimension(batch)
        ):
            cluster_ids = plans_bc.value[unit_vectors.shape[1]].crowds(unit_vectors)
            yield {
                "id": part["id"],
                "copies": part["copies"],
                "space": part["space"],
                "crowd": cluster_ids,
            }

    assigned = map_partitions(
        distinct, assign_clusters, "id long, copies long, space string, crowd long"
    )
    members = materialize(assigned.where(F.col("crowd") != NO_DENSE_CLUSTER))
    clusters = members.groupBy("space", "crowd").agg(
        F.sum("copies").alias("size"), F.min("id").alias("root")
    )
    return join_lookup(members, clusters, ["space", "crowd"]).selectExpr(
        "id", "size - copies AS links", "root"
    )


def _find_tile_edges(
    candidates: DataFrame, min_cosine: float, tile_rows: int, cell_rows: float
) -> DataFrame:
    """Return `id`, `links` and `root` for edges not internal to a dense cluster, one row per linked vector and tile."""
    # With `cell_rows` unclustered candidates per cell, a region fills half a tile, so few regions need splitting.
    region_cells = math.ceil(tile_rows / (2 * cell_rows))
    regions = F.array_distinct(
        F.transform("cells", lambda cell: F.floor(cell / region_cells))
    )
    exploded = candidates.select(
        "*", F.posexplode(F.array_prepend(regions, regions[0])).alias("turn", "region")
    )
    probes = exploded.withColumn("filed", F.col("turn") == 0).drop("turn")
    tiles = _assign_tiles(probes, tile_rows, PROBES_PER_INDEXED_ROW * tile_rows).drop(
        "space", "crowd"
    )
    return map_groups(
        tiles,
        ["tile"],
        lambda tile: _search_tile(tile, min_cosine),
        "id long, links long, root long",
    )


def _search_tile(tile: pa.Table, min_cosine: float) -> Columns:
    is_indexed, ids, copies, home_cells = (
        tile[name].to_numpy() for name in ("filed", "id", "copies", "home")
    )
    vectors, cells = (
        tile[name].combine_chunks().flatten().to_numpy() for name in ("vector", "cells")
    )
    vectors = l2_normalize(vectors.reshape(len(tile), -1))
    parent_rows = tile["cells"].combine_chunks().value_parent_indices().to_numpy()
    probe_keys = np.sort(parent_rows << 32 | cells)
    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for probes, index_rows in _iter_comparison_blocks(
        cells, ~is_indexed[parent_rows], home_cells, is_indexed
    ):
        query_rows = parent_rows[probes]
        src, dst = np.nonzero(vectors[query_rows] @ vectors[index_rows].T >= min_cosine)
        src, dst = query_rows[src], index_rows[dst]
        # Vectors that probe each other's home cells match twice, so count only the probe from the smaller id.
        reverse_keys = dst << 32 | home_cells[src]
        is_mutual = (
            probe_keys.take(np.searchsorted(probe_keys, reverse_keys), mode="clip")
            == reverse_keys
        )
        if (keep_mask := (ids[src] < ids[dst]) | ~is_mutual).any():
            src, dst = src[keep_mask], dst[keep_mask]
            np.add.at(degrees, src, copies[dst])
            np.add.at(degrees, dst, copies[src])
            roots = merge_roots(roots, src, dst)
    return {
        "id": ids[degrees > 0],
        "links": degrees[degrees > 0],
        "root": ids[roots][degrees > 0],
    }


def _assign_tiles(
    visits: DataFrame, max_index_rows: int, max_query_rows: int
) -> DataFrame:
    """Replace `region` with `tile`, so each query and index (`filed`) row pair in a space's region shares one tile.

    Both sides are hashed into buckets of roughly the given sizes, and each row is replicated once per bucket of the
    other side. Rows in the same dense cluster are never paired.
    """
    region_keys = ["space", "region"]
    limit = F.when(F.col("filed"), max_index_rows).otherwise(max_query_rows)
    sides = materialize(
        visits.groupBy(*region_keys, "crowd", "filed").agg(
            F.ceil(F.count("*") / limit).alias("parts")
        )
    )
    other_sides = sides.toDF(*region_keys, "other_crowd", "other_filed", "other_parts")
    pair_condition = (
        f"filed != other_filed AND (crowd != other_crowd OR crowd = {NO_DENSE_CLUSTER})"
    )

    paired = join_lookup(
        visits,
        sides.join(other_sides, region_keys).where(pair_condition),
        [*region_keys, "crowd", "filed"],
    )
    paired = paired.withColumn(
        "other_part", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1))
    )
    own = ("crowd", F.pmod(F.xxhash64("id"), "parts"))
    other = ("other_crowd", "other_part")
    index_tile, query_tile = (
        F.concat_ws(" ", "region", *parts, "space")
        for parts in (own + other, other + own)
    )
    tile = F.when(F.col("filed"), index_tile).otherwise(query_tile)
    return paired.select(tile.alias("tile"), *visits.drop("region").columns)


def _iter_comparison_blocks(
    cells: np.ndarray, is_probe: np.ndarray, home_cells: np.ndarray, filed: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each cell in a tile, yield its probe positions in `cells` and its index rows, in blocks of bounded size."""
    probes = np.flatnonzero(is_probe)[np.argsort(cells[is_probe], kind="stable")]
    probed_cells = cells[probes]
    sorted_rows = np.flatnonzero(filed)[np.argsort(home_cells[filed], kind="stable")]
    starts = np.flatnonzero(
        run_start_mask(home_cells[sorted_rows])
        | (np.arange(len(sorted_rows)) % RESIDENTS_PER_STEP == 0)
    )
    block_cells = home_cells[sorted_rows[starts]].astype(probed_cells.dtype)
    probe_bounds = (
        np.searchsorted(probed_cells, block_cells, side) for side in ("left", "right")
    )
    for index_rows, first, stop in zip(
        np.split(sorted_rows, starts[1:]), *probe_bounds
    ):
        for start in range(first, stop, VISITORS_PER_STEP):
            yield probes[start : min(start + VISITORS_PER_STEP, stop)], index_rows
