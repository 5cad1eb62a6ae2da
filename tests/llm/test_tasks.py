"""Tests for shipping the library to executors and bounding batch sizes and worker memory."""

import os
from pathlib import Path
from urllib.parse import urlparse
from weakref import WeakSet

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendloom.llm import tasks
from lendloom.scratch import scratch_scope
from lendloom.session import session_settings

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_library_archive_remains_available_to_late_starting_executors(
    spark, monkeypatch
):
    monkeypatch.setattr(tasks, "_SUPPLIED", WeakSet())
    with scratch_scope(spark):
        tasks.ship_library(spark)
    archives = spark.sparkContext.listFiles
    assert archives and all(Path(urlparse(uri).path).exists() for uri in archives)


def test_chunking_preserves_whole_texts_and_order():
    texts = [None, "a" * 5000, *["b" * 300] * 20, ""]
    chunks = [chunk.to_pylist() for chunk in tasks.chunk_texts(pa.array(texts), 1000)]
    assert sum(chunks, []) == [text or "" for text in texts]
    assert all(sum(map(len, chunk[:-1])) < 1000 for chunk in chunks)


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"texts": [len(batch)], "bytes": [batch.nbytes]})

    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    identity_udf = tasks.text_udf(spark, lambda texts: {"text": texts}, "text string")
    docs_df = spark.range(200, numPartitions=1).select(
        F.rpad("id", 100_000, "a").alias("text")
    )
    result_df = docs_df.select(identity_udf("text")["text"].alias("text"))
    batch_stats = result_df.mapInArrow(
        measure_batches, "texts long, bytes long"
    ).collect()
    assert sum(batch.texts for batch in batch_stats) == 200
    assert max(batch.bytes for batch in batch_stats) < 5_000_000


def test_map_batches_preserves_configured_batch_limit(spark):
    with session_settings(spark, {ARROW_BATCH_BYTES_KEY: "32m"}):
        tasks.map_batches(spark.range(1), iter, "id long")
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"


@pytest.mark.parametrize("grouped", [False, True])
def test_worker_releases_freed_memory_after_task(spark, grouped):
    def get_rss_bytes(pid):
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGESIZE"
        )

    def fragment_heap(_):
        blocks = [b"a" * size for size in [50_000] * 4000]
        # Simulate a cache: a few blocks outlive the task and prevent the heap from shrinking.
        tasks.kept_by_test = blocks[::100]
        return pa.table({"pid": [os.getpid()], "peak": [get_rss_bytes(os.getpid())]})

    input_df = spark.range(100_000, numPartitions=1)
    schema = "pid long, peak long"
    if grouped:
        result_df = tasks.map_groups(
            input_df.withColumn("key", F.col("id") < 0), ["key"], fragment_heap, schema
        )
    else:
        result_df = tasks.map_batches(
            input_df, lambda batches: fragment_heap(list(batches)).to_batches(), schema
        )
    (worker,) = result_df.collect()
    assert get_rss_bytes(worker.pid) < worker.peak - 100_000_000
