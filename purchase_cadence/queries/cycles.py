"""Purchase cycles (peaks in the gap density) per category: modality, membership and transitions."""

from pyspark.sql import DataFrame, SparkSession

from purchase_cadence.operators import cycles
from purchase_cadence.queries import sql_parts as sql
from purchase_cadence.queries.common import read_category_distribution, read_gaps

_CYCLES_CTES = f"{sql.GAPS}, {sql.statistics()}, {sql.curves(bandwidth=f'greatest(1, {sql.SILVERMAN_BANDWIDTH})')}, {sql.PEAKS}"
_NEAREST_PEAK_CTE = """nearest AS (
    SELECT category, user_id, line_id, order_date, min(peak_no) AS peak_no
    FROM (FROM waits JOIN grids USING (category) JOIN peaks USING (id)
          QUALIFY abs(x - peak_days) <= min(abs(x - peak_days)) OVER (PARTITION BY line_id) + 1e-9)
    GROUP BY ALL)"""


def cycle_shape_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each category's gaps as unimodal or multimodal, ignoring minor peaks and day-rounding artefacts."""
    return cycles.classify_cycles(
        read_category_distribution(spark, data_dir, min_samples=30)
    )


CYCLE_SHAPE_VERDICT_SQL = f"""
WITH {_CYCLES_CTES}, {sql.PROMINENCES}
SELECT category, n, coalesce(list(peak_days ORDER BY peak_days) FILTER (peak_days IS NOT NULL), []) AS cycles,
       CASE count(peak_days) WHEN 0 THEN 'none' WHEN 1 THEN 'single' ELSE 'several' END AS verdict
FROM grids LEFT JOIN (FROM prominences WHERE prominence >= top / 10) USING (id)
WHERE n >= 30 GROUP BY category, n"""


def refined_cycle_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine each peak from its grid point to the true local maximum of the density."""
    return cycles.refine_modes(read_category_distribution(spark, data_dir))


def cycle_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each gap to its nearest density peak, and count the gaps and buyers per cycle."""
    return cycles.compute_cycle_sizes(read_gaps(spark, data_dir))


CYCLE_MEMBERSHIP_SQL = f"""
WITH {_CYCLES_CTES}, {_NEAREST_PEAK_CTE}
SELECT category, peak_no, peak_days, count(line_id) AS n_gaps, count(DISTINCT user_id) AS n_users,
       n_gaps / any_value(n) AS share
FROM grids JOIN peaks USING (id) LEFT JOIN nearest USING (category, peak_no)
GROUP BY category, peak_no, peak_days"""


def cycle_switching_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's cycle transition matrix, showing whether buyers stay in one cycle or switch."""
    return cycles.count_cycle_transitions(read_gaps(spark, data_dir))


CYCLE_SWITCHING_MATRIX_SQL = f"""
WITH {_CYCLES_CTES}, {_NEAREST_PEAK_CTE}
SELECT category, from_peak, to_peak, count(*) AS n_pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY category, from_peak) AS share
FROM (SELECT category, peak_no AS from_peak,
             lead(peak_no) OVER (PARTITION BY user_id, category ORDER BY order_date) AS to_peak
      FROM nearest)
WHERE to_peak IS NOT NULL GROUP BY category, from_peak, to_peak"""
