"""Pearson correlations across many columns, using pairwise-complete observations.

Spark ML correlates only complete rows, and one ``corr`` aggregate per pair does not scale to
thousands of pairs. Instead, each task computes partial moments for every pair with a few matrix
products, and Spark merges the results.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendloom.functions.arrays import to_double_array
from lendloom.functions.numeric import ROUNDING_DECIMALS
from lendloom.operators.grouping import summarize
from lendloom.operators.matrices import Batches
from lendloom.operators.reshape import create_local_frame

_MOMENTS_SCHEMA = (
    "pair long, n double, comoment double, "
    "mean_a double, mean_b double, squares_a double, squares_b double, "
    "low_a double, low_b double, high_a double, high_b double"
)


def _moments_per_partition(
    num_cols: int, decimals: int
) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that computes a partition's pairwise moments.

    Executors need only NumPy and Arrow to run it, not this library.
    """
    names = [field.split()[0] for field in _MOMENTS_SCHEMA.split(",")]

    def split_by_null_pattern(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group rows by their non-null columns. Nulls tend to co-occur, so there are few groups."""
        cells = batch.column(0).flatten().to_numpy(zero_copy_only=False)
        values = cells.reshape(-1, num_cols).round(decimals)
        not_null = ~np.isnan(values)
        order = np.lexsort(np.packbits(not_null, axis=1).T)
        boundaries = np.flatnonzero(
            (not_null[order[1:]] != not_null[order[:-1]]).any(axis=1)
        )
        for rows in np.split(order, boundaries + 1):
            columns = np.flatnonzero(not_null[rows[0]])
            yield columns, values[np.ix_(rows, columns)]

    def compute_moments(batches: Batches) -> Batches:
        # Cell [a, b] holds the statistic for column a over rows where both a and b are non-null.
        n, mean, sum_squares, comoment = np.zeros((4, num_cols, num_cols))
        low = np.full((num_cols, num_cols), np.inf)
        high = np.full((num_cols, num_cols), -np.inf)
        for batch in filter(len, batches):
            for columns, block in split_by_null_pattern(batch):
                cells, size = np.ix_(columns, columns), len(block)
                block_mean = block.mean(axis=0)
                centred = block - block_mean
                products = centred.T @ centred
                delta = block_mean[:, None] - mean[cells]
                block_weight = size / (n[cells] + size)
                comoment[cells] += products + delta * delta.T * n[cells] * block_weight
                sum_squares[cells] += (
                    np.diag(products)[:, None] + delta**2 * n[cells] * block_weight
                )
                mean[cells] += delta * block_weight
                n[cells] += size
                low[cells] = np.minimum(low[cells], block.min(axis=0)[:, None])
                high[cells] = np.maximum(high[cells], block.max(axis=0)[:, None])
        upper = np.triu_indices(num_cols, k=1)
        sides = [
            side
            for moment in (mean, sum_squares, low, high)
            for side in (moment, moment.T)
        ]
        moments = [matrix[upper] for matrix in (n, comoment, *sides)]
        yield pa.record_batch([np.arange(len(upper[0])), *moments], names=names)

    return compute_moments


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``pair_count`` and ``correlation`` for each column pair, with its names in sorted order.

    The correlation is null if either column is constant, to 9 decimals, over the pair's rows.
    """
    names = sorted(columns)
    compute_moments = _moments_per_partition(len(names), ROUNDING_DECIMALS)
    values = df.select(to_double_array(names).alias("values"))
    partials = values.mapInArrow(compute_moments, _MOMENTS_SCHEMA).where("n > 0")

    n = F.col("n")
    pair_window = Window.partitionBy("pair")
    mean_deltas = {
        f"shift_{side}": F.col(f"mean_{side}")
        - F.sum(n * F.col(f"mean_{side}")).over(pair_window)
        / F.sum(n).over(pair_window)
        for side in "ab"
    }
    corr = F.expr("""try_divide(
            sum(comoment + n * shift_a * shift_b),
            sqrt(sum(squares_a + n * shift_a * shift_a))
                * sqrt(sum(squares_b + n * shift_b * shift_b)))""")
    is_defined = F.expr(
        "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    ) & ~F.isnan(corr)
    merged = summarize(
        partials.withColumns(mean_deltas),
        "pair",
        pair_count=F.sum(n).cast("bigint"),
        correlation=F.when(
            is_defined, F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)
        ),
    )
    pairs = zip(*np.triu_indices(len(names), k=1))
    labels = create_local_frame(
        df.sparkSession,
        ((pair, names[a], names[b]) for pair, (a, b) in enumerate(pairs)),
        "pair long, feature_a string, feature_b string",
    )
    return labels.join(merged, "pair", "left").drop("pair").fillna(0, "pair_count")
