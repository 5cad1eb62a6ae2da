"""Job that rewrites a table with its numeric columns downcast to the smallest lossless types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.functions.naming import quoted
from lendloom.operators.narrowing import downcast_numeric, numeric_columns
from lendloom.sources.schemas import INSTALLMENTS_PAYMENTS
from lendloom.sources.store import publish
from lendloom.sources.tables import read_table


def narrow_types(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = INSTALLMENTS_PAYMENTS.name,
) -> DataFrame:
    """Write any source or feature table with its numeric columns losslessly downcast.

    Returns the rows cast back to their input types for comparison, plus a ``stored_types`` column.
    """
    input_df = read_table(spark, input_dir, table)
    stored_df = publish(downcast_numeric(input_df), output_dir, f"{table}_narrow")
    upcast_columns = {
        name: F.col(quoted(name)).cast(data_type)
        for name, data_type in numeric_columns(input_df).items()
    }
    stored_types = ",".join(map(":".join, numeric_columns(stored_df).items()))
    return stored_df.withColumns(
        {**upcast_columns, "stored_types": F.lit(stored_types)}
    )
