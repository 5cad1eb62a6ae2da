"""Utilities for reading tables as streams and running checkpointed streaming queries.

A streaming job processes all available data in micro-batches and then stops. When restarted with
the same output folder it resumes from its checkpoint, whether the last run succeeded or failed.
"""

import hashlib
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from lendloom import filesystem
from lendloom.operators.grouping import Keys
from lendloom.scratch import materialize, output_folder, scratch_scope
from lendloom.sources.schemas import Source
from lendloom.sources.store import KeyedTable, Table
from lendloom.sources.tables import (
    is_plain_parquet,
    locate_source,
    parquet_options,
    read_source,
)

# Target number of micro-batches for a backlog, and the file limit per batch.
DEFAULT_BATCH_COUNT = 3
MAX_FILES_PER_BATCH = 1000

# Spark skips files this much older than the newest. Set high, as moved or restored files can be old.
_MAX_FILE_AGE = "36500d"

Transform = Callable[[DataFrame], DataFrame]


class StreamJob:
    """A named streaming query with its checkpoint and result table in one output folder."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output_dir: str | None,
        batches: int = DEFAULT_BATCH_COUNT,
    ):
        self.spark = spark
        self.name = name
        self.batches = batches
        self.folder = output_folder(spark, output_dir)

    def table(self, suffix: str = "") -> Table:
        """Return the job's result table, or a side table if ``suffix`` is given."""
        return Table(
            self.spark, self.folder, f"{self.name}_{suffix}" if suffix else self.name
        )

    def reader(self, file_count: int) -> DataStreamReader:
        """Return a stream reader that splits ``file_count`` files of any age across the batches."""
        files_per_trigger = min(
            max(math.ceil(file_count / self.batches), 1), MAX_FILES_PER_BATCH
        )
        return self.spark.readStream.options(
            maxFilesPerTrigger=files_per_trigger, maxFileAge=_MAX_FILE_AGE
        )

    def read(self, input_dir: str, source: Source, columns: Sequence[str]) -> DataFrame:
        """Stream the given source columns with their declared types; each run reads only new data.

        A folder of Parquet files, including subfolders, is read in place. Any other input, such as
        a single file, is staged and streamed through ``replay``.
        """
        spark = self.spark
        location = locate_source(self.spark, input_dir, source)
        file_count = 0
        if not filesystem.is_empty_directory(spark, location):
            is_parquet_dir = filesystem.is_directory(
                spark, location
            ) and is_plain_parquet(spark, location)
            version = (
                None if is_parquet_dir else filesystem.fingerprint_path(spark, location)
            )
            source_df = source.conform(read_source(spark, input_dir, source), *columns)
            if version:
                return self.replay(source_df, source.name, version)
            file_count = len(source_df.inputFiles())
        reader = self.reader(file_count).options(**parquet_options(spark, location))
        return source.conform(
            reader.schema(source.schema(*columns)).parquet(location), *columns
        )

    def replay(self, df: DataFrame, name: str, version: str) -> DataFrame:
        """Stream a static DataFrame by staging its rows as files, once per ``version``.

        A new version appends only the rows not yet staged. A stream cannot retract rows, so a
        ``ValueError`` is raised if any previously staged row was updated or deleted.
        """
        staging_table = self.table(f"replayed_{name}")
        label = hashlib.sha256(version.encode()).hexdigest()
        if not staging_table.has(label):
            new_rows, expected_count = df, df.count()
            if staging_table.exists():
                new_rows = materialize(df.exceptAll(staging_table.read()))
                expected_count -= staging_table.read().count()
                if new_rows.count() != expected_count:
                    raise ValueError(
                        f"{name} has lost rows that {self.name} has already processed"
                    )
            staging_table.append(
                new_rows,
                label,
                maxRecordsPerFile=math.ceil(expected_count / self.batches),
            )
        commit_dirs = ",".join(
            commit.path.rsplit("/", 1)[-1] for commit in staging_table.commits()
        )
        file_glob = f"{staging_table.path}/{{{commit_dirs}}}/*.parquet"
        reader = self.reader(filesystem.count_glob_matches(self.spark, file_glob))
        return reader.schema(df.schema).parquet(file_glob)

    def for_each_batch(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``write_batch`` with each micro-batch and a label that is stable across retries.

        A batch's scratch space is released as soon as the batch is written.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                write_batch(batch, f"batch{batch_id}")

        self._run(
            stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
        )

    def append_batches(self, stream: DataFrame, transform: Transform) -> DataFrame:
        """Append each transformed batch to the result table exactly once, and return the table."""
        table = self.table()
        self.for_each_batch(
            stream, lambda batch, label: table.append(transform(batch), label)
        )
        return self.result(table, stream, transform)

    def upsert(
        self, updates: DataFrame, keys: Keys, transform: Transform = lambda batch: batch
    ) -> DataFrame:
        """Upsert each batch's updated groups from a streaming aggregation, and return the table.

        The aggregates are held in Spark's state store, so the cost of a batch is independent of
        the table size. Retries are idempotent because they write the same values again.
        """
        table = KeyedTable(self.spark, self.folder, self.name, keys)
        self.for_each_batch(
            updates, lambda batch, _: table.upsert(transform(batch)), "update"
        )
        return self.result(table, updates, transform)

    def result(
        self, table: Table, stream: DataFrame, transform: Transform
    ) -> DataFrame:
        """Read the sink table, or return an empty DataFrame with its schema if it does not exist yet."""
        if table.exists():
            return table.read()
        return transform(self.spark.createDataFrame([], stream.schema))

    def _run(self, writer: DataStreamWriter) -> None:
        checkpoint = f"{self.folder}/{self.name}_checkpoint"
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
