"""Matrix operations on a column of equal-length arrays, one Arrow batch at a time.

Task functions are serialized by value, so executors need NumPy and Arrow but not this library.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.functions.naming import ColumnOrName

# Maximum number of partial sums merged by a single task or by the driver.
FAN_IN = 64

Batches = Iterator[pa.RecordBatch]


def _sum_per_partition(
    func: Callable[[np.ndarray], np.ndarray],
) -> Callable[[Batches], Batches]:
    def sum_batches(batches: Batches) -> Batches:
        total = None
        for batch in filter(len, batches):
            cells = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            batch_result = func(cells.reshape(len(batch), -1))
            total = batch_result if total is None else total + batch_result
        if total is not None:
            yield pa.record_batch([pa.array([total])], names=["total"])

    return sum_batches


def sum_over_rows(
    df: DataFrame, func: Callable[[np.ndarray], np.ndarray], fan_in: int = FAN_IN
) -> np.ndarray:
    """Sum ``func`` over all batches of a DataFrame with a single ``array<double>`` column.

    ``func`` receives a batch as a matrix, with NaN for null, and returns a fixed-size vector.
    Partial sums are merged by tree aggregation, so the work stays distributed at any task count.
    """
    num_partitions = df.rdd.getNumPartitions()
    sums = df.toDF("values").mapInArrow(_sum_per_partition(func), "total array<double>")
    while num_partitions > fan_in:
        num_partitions = -(-num_partitions // fan_in)
        merge_sums = _sum_per_partition(lambda partial_sums: partial_sums.sum(axis=0))
        sums = sums.repartition(num_partitions).mapInArrow(merge_sums, sums.schema)
    return sum(sums.toArrow().column(0).to_numpy())


def map_rows(values: ColumnOrName, func: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Transform equal-length numeric arrays by passing each Arrow batch to ``func`` as a matrix."""

    @F.arrow_udf("array<double>")
    def apply(arrays: pa.Array) -> pa.Array:
        cells = arrays.flatten().to_numpy(zero_copy_only=False)
        result = func(cells.reshape(len(arrays), -1))
        offsets = np.arange(0, result.size + 1, result.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return apply(values)
