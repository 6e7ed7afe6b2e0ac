"""Mixes sources into a single training order with time-varying sampling weights.

Each source has a piecewise linear weight schedule over the time interval [0, 1]. The token budget is allocated in
proportion to the schedule integrals. A source's documents are reshuffled every epoch and concatenated into a stream,
and its schedule defines the cumulative token demand on that stream over time. Inverting the cumulative demand assigns
each document a time, and a single range sort by time interleaves all sources. There is no sampling noise: at any
position in the order, every source is within half a document of its demand.

Only ids and sizes are shuffled, and no task holds an entire source or the full list of sources. The implementation
uses only built-in DataFrame functions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import is_true, require_columns
from purchase_cadence.llm.running_totals import with_exclusive_running_totals
from purchase_cadence.scaling.joins import join_lookup, null_safe_join
from purchase_cadence.scaling.workspace import materialize

# Sum weights as decimals so that totals do not depend on how the sources are partitioned.
WEIGHT_DECIMAL_TYPE = "decimal(28, 12)"
WEIGHT_LIMIT = 1e15


@dataclass(frozen=True)
class TokenBudget:
    """Limits on the number of tokens in the mix.

    Attributes:
        share: size of the mix, as a multiple of the total token count of all documents.
        max_epochs: cap on the tokens taken from a source, as a multiple of its size. The excess is redistributed to
            the other sources by weight; if all sources are capped, the mix is smaller than `share` requests.
    """

    share: float = 1.0
    max_epochs: float = 4.0

    def __post_init__(self) -> None:
        if not (0 <= self.share < math.inf and 0 < self.max_epochs < math.inf):
            raise ValueError(
                "share must be at least 0, max_epochs above 0, and both finite."
            )


@dataclass(frozen=True)
class Curriculum:
    """A training mix, described per source, per document copy and per input document.

    Attributes:
        sources: one row per `source`, with its `source_size`, time-averaged `weight` and `target` token count.
        order: the sorted training order. One row per document copy, with its `position` (token offset), schedule
            `time`, `doc_id`, `source`, zero-based `epoch` and `length`.
        documents: one row per input row, with `doc_id`, `source`, `size`, `source_size`, `target`, the tokens `taken`
            across its `n_copies`, and its `first_position` (null if unused).
    """

    sources: DataFrame
    order: DataFrame
    documents: DataFrame


def schedule(*knots: tuple[float, float | Column]) -> Column:
    """Build a schedule from `(time, weight)` knots spanning time 0 to 1. Two knots at the same time define a step."""
    points = F.array(
        *(
            F.struct(F.lit(time).alias("time"), F.lit(weight).alias("weight"))
            for time, weight in knots
        )
    )
    return points.cast("array<struct<time: double, weight: double>>")


def build_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: TokenBudget = TokenBudget(),
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    seed: int = 0,
) -> Curriculum:
    """Build a training mix from documents with token counts in `size_col` and a table of `source` and `schedule`.

    Each source contributes exactly its target, rounded to the nearest token. Only its last copy may be truncated to a
    `length` below the document's size. Time equals the fraction of the mix consumed, provided the weights have a
    constant sum and no source is capped. The result depends on the rows and the seed, not on partitioning.

    Null is treated as a regular source, and a source without a schedule contributes nothing. A null or negative size
    counts as 0, and such documents are never selected. Very long documents are positioned by their midpoint. Duplicate
    rows and rows with a null id count as separate documents. Ties in time are broken by source. Empty input produces
    empty results, and extra columns are ignored.

    Raises:
        ValueError: if a source has multiple schedules, times that do not ascend from 0 to 1, or an invalid weight.
    """
    require_columns(docs, [id_col, source_col, size_col])
    size = F.greatest(F.col(size_col).cast("long"), F.lit(0))
    rows = docs.select(
        F.monotonically_increasing_id(), F.col(id_col).cast("long"), source_col, size
    )
    rows = materialize(rows.toDF("row", "doc_id", "source", "size"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        _with_token_targets(
            null_safe_join(sizes, _integrate_schedules(schedules), ["source"], "left"),
            budget,
        )
    )

    documents = join_lookup(
        rows, sources.select("source", "source_size", "target"), ["source"]
    )
    copies = join_lookup(
        _build_source_streams(documents, seed),
        sources.select("source", "schedule", "areas"),
        ["source"],
    )
    time = _inverse_schedule_cdf(F.col("demand")).alias("time")
    scheduled = copies.select(
        time, "row", "doc_id", "source", "epoch", "start", "length"
    )
    order = with_exclusive_running_totals(
        scheduled, [], ["time", "source", "start"], {"position": "length"}
    )

    usage_stats = order.groupBy("row").agg(
        F.sum("length").alias("taken"),
        F.count("*").alias("n_copies"),
        F.min("position").alias("first_position"),
    )
    return Curriculum(
        sources.select(
            "source", "source_size", F.col("weight").cast("double"), "target"
        ),
        order.select("position", "time", "doc_id", "source", "epoch", "length"),
        documents.join(usage_stats.hint("merge"), "row", "left")
        .fillna(0, ["taken", "n_copies"])
        .drop("row"),
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate the schedules and add `areas`, the cumulative integral at each knot."""
    require_columns(schedules, ["source", "schedule"])
    schedules = materialize(schedules.select("source", "schedule"))
    knots = F.col("schedule")
    times = knots["time"]
    has_valid_knots = F.forall(
        knots,
        lambda knot: knot["time"].isNotNull() & knot["weight"].between(0, WEIGHT_LIMIT),
    )
    is_valid = (
        has_valid_knots
        & (times == F.sort_array(times))
        & (F.array_min(times) == 0)
        & (F.array_max(times) == 1)
    )
    validity = schedules.groupBy("source").agg(
        ((F.count("*") == 1) & F.bool_and(is_true(is_valid))).alias("is_valid")
    )
    if invalid := validity.where("NOT is_valid").first():
        raise ValueError(
            f"Source {invalid.source!r} needs one schedule, from time 0 to 1, with weights from 0 to {WEIGHT_LIMIT:g}."
        )

    def add_trapezoid(areas: Column, end: Column) -> Column:
        start = F.element_at(knots, F.size(areas))
        trapezoid = (
            (end["time"] - start["time"]) * (start["weight"] + end["weight"]) / 2
        )
        return F.array_append(areas, F.element_at(areas, -1) + trapezoid)

    areas = F.aggregate(
        F.slice(knots, 2, F.size(knots)), F.array(F.lit(0.0)), add_trapezoid
    )
    return schedules.withColumn("areas", areas)


def _with_token_targets(sources: DataFrame, budget: TokenBudget) -> DataFrame:
    """Add `weight` and `target`, where the target is a global rate times the weight, capped at `max_epochs`.

    Sources hit their caps in order of size-to-weight ratio. Assuming that the first k are capped never overestimates
    the rate and is exact for the correct k, so the rate is the maximum over all k.
    """
    weighted = sources.withColumn(
        "weight",
        F.coalesce(F.element_at("areas", -1), F.lit(0)).cast(WEIGHT_DECIMAL_TYPE),
    )
    weighted = materialize(weighted)
    total_tokens, total_weight = weighted.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    weight = F.col("weight").cast("double")
    max_epochs = float(budget.max_epochs)
    active = (
        weighted.where(weight > 0)
        .withColumn("reach", F.col("source_size") / weight)
        .drop("schedule", "areas")
    )
    ranked = with_exclusive_running_totals(
        active, [], ["reach", "source"], {"spent": "source_size", "served": "weight"}
    )
    remaining_tokens = float(budget.share) * (total_tokens or 0) - max_epochs * F.col(
        "spent"
    )
    remaining_weight = (F.lit(total_weight) - F.col("served")).cast("double")
    rate = (
        ranked.agg(F.max(F.try_divide(remaining_tokens, remaining_weight))).first()[0]
        or 0.0
    )
    return weighted.withColumn(
        "target", F.least(rate * weight, max_epochs * F.col("source_size"))
    )


def _build_source_streams(documents: DataFrame, seed: int) -> DataFrame:
    """Return the copies that fill each source's target, with their `start` offset and midpoint `demand` (0 to 1)."""
    eligible = documents.withColumn("quota", F.floor(F.col("target") + 0.5)).where(
        "size > 0 AND quota > 0"
    )
    last_epoch = F.call_function("div", F.col("quota") - 1, F.col("source_size")).cast(
        "int"
    )
    copies = eligible.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    ).drop("source_size", "target")
    hashed = copies.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "doc_id", "size")
    )
    streams = with_exclusive_running_totals(
        hashed, ["source"], ["epoch", "draw", "doc_id", "row"], {"start": "size"}
    )
    selected = streams.where("start < quota").withColumn(
        "length", F.least("size", F.col("quota") - F.col("start"))
    )
    return selected.withColumn(
        "demand", (F.col("start") + F.col("length") / 2) / F.col("quota")
    )


def _inverse_schedule_cdf(quantile: Column) -> Column:
    """Solve a quadratic for the time at which the integral of the row's schedule reaches `quantile` of its total."""
    target_area = quantile * F.element_at("areas", -1)
    segment_idx = F.size(F.filter("areas", lambda area: area < target_area))
    start = F.element_at("schedule", segment_idx)
    end = F.element_at("schedule", segment_idx + 1)
    slope = (end["weight"] - start["weight"]) / (end["time"] - start["time"])
    remaining_area = target_area - F.element_at("areas", segment_idx)
    # This form of the quadratic formula needs no special case for zero slope and is numerically stable near it.
    weight_at_root = F.sqrt(
        F.greatest(start["weight"] ** 2 + 2 * slope * remaining_area, F.lit(0.0))
    )
    return F.least(
        start["time"] + 2 * remaining_area / (start["weight"] + weight_at_root),
        end["time"],
    )
