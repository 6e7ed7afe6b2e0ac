"""Normalize values that differ only in case, leading or trailing spaces, or Unicode form.

A purchase recorded under a variant spelling is missing from the buyer's sequence, which merges two gaps into one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from purchase_cadence.scaling.joins import join_lookup


def find_spelling_variants(df: DataFrame, column: str = "category") -> DataFrame:
    """Map each non-canonical value of `column` to its most frequent equivalent, `usual_spelling`."""
    variant_window = Window.partitionBy(
        F.collate(F.trim(column), "UNICODE_CI")
    ).orderBy(F.desc("count"), column)
    return (
        df.groupBy(column)
        .count()
        .select(column, F.first(column).over(variant_window).alias("usual_spelling"))
        .where(F.col(column) != F.col("usual_spelling"))
    )


def normalize_spellings(df: DataFrame, column: str = "category") -> DataFrame:
    """Replace each spelling variant in `column` with its most frequent equivalent."""
    joined = join_lookup(df, find_spelling_variants(df, column), [column], "left")
    return joined.withColumn(column, F.coalesce("usual_spelling", column)).drop(
        "usual_spelling"
    )
