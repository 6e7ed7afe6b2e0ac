"""Connected components of an edge list, computed by hooking and pointer jumping on DataFrames."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_cadence.scaling.joins import SizedLookup, join_lookup
from purchase_cadence.scaling.limits import task_rows
from purchase_cadence.scaling.workspace import new_work_dir, materialize_as_parquet

# Checkpoints keep the optimizer's size estimate, which each self-join squares. Writing to Parquet restores the true size.
JUMPS_PER_CHECKPOINT = 4


def connected_components(
    edges_df: DataFrame, prior_roots_df: DataFrame | None = None
) -> DataFrame:
    """Map each `node` of the edges `a`-`b` to its `root`, the smallest node in its component. Roots get no row.

    `prior_roots_df` is an earlier result to extend with these edges. Each iteration hooks every node to its
    smallest neighbour and contracts the resulting trees to their roots, so the iteration count is logarithmic.
    Skew from high-degree nodes is handled by partial aggregation and `join_lookup`.
    """
    roots_df = prior_roots_df
    active_edges = _contract_edges(
        edges_df.select("a", "b"),
        None if prior_roots_df is None else SizedLookup.of(prior_roots_df),
    )
    while active_edges.n_rows:
        # An edge is only two numbers, so edges need far fewer partitions than their source documents.
        n_partitions = math.ceil(active_edges.n_rows / task_rows(edges_df.sparkSession))
        edges_df = active_edges.table.coalesce(n_partitions)
        forest_df = edges_df.groupBy(F.greatest("a", "b").alias("node")).agg(
            F.min(F.least("a", "b")).alias("root")
        )
        new_roots = _compress_paths(forest_df.coalesce(n_partitions))
        if roots_df is not None:
            roots_df = SizedLookup.of(
                with_roots(roots_df, new_roots, "root", "root").unionByName(
                    new_roots.table
                )
            ).table
        else:
            roots_df = new_roots.table
        active_edges = _contract_edges(edges_df, new_roots)
    return active_edges.table.toDF("node", "root") if roots_df is None else roots_df


def with_roots(
    df: DataFrame, roots: DataFrame | SizedLookup, node_col: str, root_col: str
) -> DataFrame:
    """Set `root_col` to the root of `node_col`. A node missing from `roots` is its own root."""
    lookup = roots.select(F.col("node").alias(node_col), F.col("root").alias("_root"))
    joined_df = join_lookup(df, lookup, [node_col], "left")
    return joined_df.withColumn(root_col, F.coalesce("_root", node_col)).drop("_root")


def _contract_edges(edges_df: DataFrame, roots: SizedLookup | None) -> SizedLookup:
    """Replace each edge's endpoints with their roots and drop self-loops."""
    if roots is not None:
        edges_df = with_roots(with_roots(edges_df, roots, "a", "a"), roots, "b", "b")
    return SizedLookup.of(edges_df.where("a != b"))


def _compress_paths(forest_df: DataFrame) -> SizedLookup:
    """Point every node of a forest directly at its root, halving the depth in each iteration."""
    parents = SizedLookup.of(
        materialize_as_parquet(
            forest_df, new_work_dir(forest_df.sparkSession, "forest")
        )
    )
    for _ in range(JUMPS_PER_CHECKPOINT):
        grandparents = SizedLookup.of(
            with_roots(parents.table, parents, "root", "further")
        )
        if grandparents.table.where("further != root").isEmpty():
            return parents
        parents = grandparents.select("node", F.col("further").alias("root"))
    return _compress_paths(parents.table)
