"""NumPy routines as column functions, for arithmetic on the bounded arrays that Spark has aggregated."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from purchase_cadence.scaling.shipping import ship_package


def apply_to_batches(
    routine: Callable[..., pa.Array], returns: DataType | str, *columns: Column | str
) -> Column:
    """Call `routine` on whole Arrow batches of `columns`; it returns one value per row."""
    ship_package(SparkSession.active())
    return F.arrow_udf(routine, returns)(*columns)


def apply_to_rows(
    routine: Callable[..., object], returns: str, *columns: Column | str
) -> Column:
    """Call `routine` on every row of `columns`, which cross to Python in Arrow batches.

    Array columns arrive as NumPy arrays. A struct is returned as a tuple. A row with a null argument
    gives null.
    """
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def on_batch(*arrays: pa.Array) -> pa.Array:
        rows = zip(*map(_cells, arrays))
        results = [
            None if any(cell is None for cell in row) else routine(*row) for row in rows
        ]
        return pa.array(results, arrow_type)

    on_batch.__name__ = routine.__name__
    return apply_to_batches(on_batch, spark_type, *columns)


def _cells(array: pa.Array) -> list | np.ndarray:
    return (
        array.to_numpy(zero_copy_only=False)
        if pa.types.is_list(array.type)
        else array.to_pylist()
    )
