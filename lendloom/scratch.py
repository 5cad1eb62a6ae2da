"""Scratch directories on shared cluster storage that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lendloom import filesystem

# Scratch directories created in the innermost active scope.
_scope: ContextVar[list[str]] = ContextVar("scratch_scope")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def application_folder(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the Spark application ends."""
    path = f"{shared_folder(spark).rstrip('/')}/lendloom-{uuid.uuid4().hex}"
    filesystem.create_temp_directory(spark, path)
    return path


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory, deleted when its ``scratch_scope`` or the application ends."""
    path = application_folder(spark)
    _scope.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch directories on exit, invalidating DataFrames that read them."""
    created_dirs: list[str] = []
    token = _scope.set(created_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in created_dirs:
            filesystem.remove_temp_directory(spark, path)


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, or a new scratch directory for an ad hoc run."""
    return output_dir or scratch_folder(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, so reuse does not recompute it.

    Unlike a cache, it survives executor loss and gives Spark size statistics for join planning.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_step(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate scratch data."""
    path = f"{scratch_folder(spark)}/rows"
    with scratch_scope(spark):
        df = build_fn()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
