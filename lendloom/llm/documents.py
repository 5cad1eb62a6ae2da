"""Shared expressions and joins for corpus operators. A corpus has ``doc_id`` and ``text``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.operators.joins import lookup_join
from lendloom.scratch import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Row limit for broadcasting a narrow table (a few numeric columns).
MAX_BROADCAST_ROWS = 1_000_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def word_count() -> Column:
    """Count the words in the ``text`` column."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def row_key() -> Column:
    """Hash id and text into a key shared only by duplicate rows, even with null or reused ids."""
    return F.xxhash64("doc_id", "text")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given deterministic fold; false for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` so array functions don't recompute it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_to_corpus(
    docs: DataFrame, key: Column, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Join documents to a narrow lookup table, matching ``key`` against its first column.

    The lookup table is materialized and counted. If it is small, it is broadcast to avoid shuffling
    the text; otherwise the documents are shuffled once, with skewed keys salted.
    """
    key_col = unique_column_name(docs, "_key")
    materialized_lookup = materialize(
        lookup_df.withColumnRenamed(lookup_df.columns[0], key_col)
    )
    keyed_docs = docs.withColumn(key_col, key)
    if materialized_lookup.count() <= MAX_BROADCAST_ROWS:
        return keyed_docs.join(F.broadcast(materialized_lookup), key_col, how).drop(
            key_col
        )
    # Temporarily rename the document columns to avoid collisions with those added by salting.
    original_names = {f"column_{i}": column for i, column in enumerate(docs.columns)}
    joined = lookup_join(
        keyed_docs.toDF(*original_names, key_col), materialized_lookup, key_col, how
    ).drop(key_col)
    return joined.toDF(
        *(original_names.get(column, column) for column in joined.columns)
    )
