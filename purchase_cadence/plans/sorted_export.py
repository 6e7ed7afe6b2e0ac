"""Exports all purchases as globally sorted CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_cadence.scaling.limits import get_shuffle_partitions
from purchase_cadence.scaling.ordering import with_row_index
from purchase_cadence.sources.csv_output import write_csv
from purchase_cadence.sources.outputs import Outputs

EXPORT_ORDER = ("user_id", "category", "order_date", "line_id")
# Spark pads part file numbers to five digits, so file names would sort out of order beyond this limit.
MAX_FILES = 100_000


def export_sorted(
    purchases: DataFrame, output_dir: str, sort_cols: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Write sorted CSV files to the `purchases` directory and return the rows with their global `row_position`.

    Rows are sorted ascending, nulls last. Each file holds one range partition, and file names follow the sort order.
    A rerun overwrites the export.
    """
    spark = purchases.sparkSession
    sort_exprs = [F.asc_nulls_last(name) for name in sort_cols]
    partitioned = purchases.repartitionByRange(
        min(get_shuffle_partitions(spark), MAX_FILES), *sort_exprs
    )
    indexed = with_row_index(
        partitioned.sortWithinPartitions(*sort_exprs), "row_position"
    )
    with Outputs(spark, output_dir).replace() as staging:
        write_csv(indexed.drop("row_position"), staging.path("purchases"))
    return indexed
