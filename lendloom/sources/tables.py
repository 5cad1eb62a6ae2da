"""Locate and read a job's input tables.

In an input directory, the table ``bureau`` may be ``bureau.parquet``, ``bureau.csv``, or a
``bureau/`` directory containing Parquet files, CSV files or a table stored by another job.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lendloom import filesystem
from lendloom.session import map_concurrently
from lendloom.sources import csv_files
from lendloom.sources.csv_tables import read_csv_table
from lendloom.sources.dictionaries import scan_dictionary_folder
from lendloom.sources.schemas import CSV_LINES, DICTIONARY_FILES, SOURCES, Source
from lendloom.sources.store import Table, read_stored_table


def find_table(spark: SparkSession, input_dir: str, *names: str) -> str | None:
    """Return the path of the first matching table, ignoring file name case, or None if not found."""
    default_path = f"{input_dir.rstrip('/')}/{names[0]}.parquet"
    if filesystem.exists(spark, default_path):
        return default_path
    paths = filesystem.glob(spark, f"{input_dir.rstrip('/')}/*")
    paths_by_stem = {
        path.rsplit("/", 1)[-1].split(".")[0].lower(): path for path in paths
    }
    return next((paths_by_stem[name] for name in names if name in paths_by_stem), None)


def locate_source(spark: SparkSession, input_dir: str, source: Source) -> str:
    """Return a source's path in the input directory, or raise ``FileNotFoundError``."""
    path = find_table(spark, input_dir, source.name, *source.aliases)
    if path is None:
        raise FileNotFoundError(f"No table named {source.name} in {input_dir}")
    return path


def is_plain_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a path contains plain Parquet rather than CSV files or a table stored by a job."""
    folder, name = path.rsplit("/", 1)
    if name.endswith(".parquet"):
        return True
    return (
        not csv_files.contains_csv(spark, path)
        and not Table(spark, folder, name).exists()
    )


def parquet_options(spark: SparkSession, path: str) -> dict[str, bool]:
    """Return reader options: partition discovery for layouts like ``day=1``, otherwise recursive lookup."""
    partition_count = filesystem.count_glob_matches(spark, f"{path}/*=*")
    is_partitioned = partition_count and not filesystem.count_glob_matches(
        spark, f"{path}/*.parquet"
    )
    return {"recursiveFileLookup": not is_partitioned}


def read_source(spark: SparkSession, input_dir: str, source: Source) -> DataFrame:
    """Read all columns of a source from Parquet, CSV or a table stored by another job."""
    path = locate_source(spark, input_dir, source)
    if is_plain_parquet(spark, path):
        return spark.read.options(**parquet_options(spark, path)).parquet(path)
    if csv_files.contains_csv(spark, path):
        return read_csv_table(spark, path, source)
    return read_stored_table(spark, *path.rsplit("/", 1))


def get_source_fingerprints(
    spark: SparkSession, input_dir: str, sources: Iterable[Source]
) -> dict[str, str]:
    """Return a fingerprint of each source's files for change detection, skipping missing sources."""
    source_paths = {
        source.name: find_table(spark, input_dir, source.name, *source.aliases)
        for source in sources
    }
    return {
        name: filesystem.fingerprint_path(spark, path)
        for name, path in source_paths.items()
        if path
    }


def read_sources(
    spark: SparkSession, input_dir: str, *sources: Source
) -> dict[Source, DataFrame]:
    """Read the given sources concurrently (default: all six)."""
    sources = sources or SOURCES
    dfs = map_concurrently(
        spark, lambda source: read_source(spark, input_dir, source), sources
    )
    return dict(zip(sources, dfs))


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a source or any other table, such as a stored feature table, by name."""
    sources_by_name = {source.name: source for source in SOURCES}
    return read_source(
        spark, input_dir, sources_by_name.get(name, Source(name, required={}))
    )


def read_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read delivered CSV lines from the ``csv_lines`` table, falling back to files in ``input_dir``.

    ``input_dir`` may contain several sources or be the subdirectory of a single source.
    """
    if find_table(spark, input_dir, CSV_LINES.name):
        return CSV_LINES.conform(read_source(spark, input_dir, CSV_LINES))
    parent, _, name = input_dir.rstrip("/").rpartition("/")
    if any(name == source.name for source in SOURCES):
        return csv_files.read_lines(spark, parent or ".", input_dir)
    return csv_files.read_lines(spark, input_dir)


def read_dictionary_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read data dictionaries from the ``dictionary_files`` table, falling back to files in ``input_dir``."""
    if find_table(spark, input_dir, DICTIONARY_FILES.name):
        return read_source(spark, input_dir, DICTIONARY_FILES)
    return scan_dictionary_folder(spark, input_dir)
