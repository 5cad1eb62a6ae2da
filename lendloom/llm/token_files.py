"""Read and write token ids as fixed-length packed sequences in Arrow IPC files.

Each shard stores a contiguous range of documents. Its record batches have one row per sequence:

    input_ids       fixed_size_list<uint16 or uint32>  token ids
    attention_mask  fixed_size_list<bool>              false for padding at the end of a shard
    doc_ids         list<int64>                        documents that start in this sequence
    doc_starts      list<int32>                        start offsets of those documents

Batches are uncompressed and all but the last have the same length, so a reader can compute any
sequence's position and read it zero-copy from the memory-mapped file. The ``shards`` table lists
the files in order. Each task attempt writes its own file, and only successful attempts are listed.
"""

import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom import filesystem
from lendloom.llm.ragged import Ragged
from lendloom.llm.tasks import Batches, chunk_texts, map_batches
from lendloom.llm.tokenizing import TokenizerSpec, load_encoder
from lendloom.operators.running import running_totals
from lendloom.sources.store import Table

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 512
SHARD_TABLE = "shards"

_ENCODE_CHUNK_BYTES = 4 << 20
_INDEX_BATCH_ROWS = 10_000
_SHARD_SCHEMA = (
    "shard int, file string, n_documents long, n_tokens long, n_sequences long"
)
_DOCUMENT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], pa.int64())
)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


class _SequencePacker:
    """Packs a stream of documents into record batches, buffering less than one batch."""

    def __init__(self, id_type: pa.DataType, length: int, batch_rows: int, pad_id: int):
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(id_type, length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            }
        )
        self.n_documents = self.n_tokens = 0
        self._length = length
        self._batch_tokens = length * batch_rows
        self._pad_id = pad_id
        self._ids = np.empty(0, id_type.to_pandas_dtype())
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.empty(0, np.int64)

    def add(self, doc_ids: pa.Array, token_ids: Ragged) -> Batches:
        """Append documents to the buffer and yield any full batches."""
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids.values)
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._starts = np.concatenate(
            [self._starts, len(self._ids) + token_ids.bounds[:-1]]
        )
        self._ids = np.concatenate([self._ids, token_ids.values])
        while len(self._ids) >= self._batch_tokens:
            yield self._cut(self._batch_tokens)

    def finish(self) -> Batches:
        """Flush the buffered token ids, padding the last sequence to full length."""
        if len(self._ids):
            yield self._cut(len(self._ids))

    def _cut(self, n_tokens: int) -> pa.RecordBatch:
        ids = np.pad(
            self._ids[:n_tokens],
            (0, -n_tokens % self._length),
            constant_values=self._pad_id,
        )
        offsets = np.searchsorted(
            self._starts, np.arange(0, len(ids) + 1, self._length)
        )
        n_started_docs = offsets[-1]
        doc_starts = (self._starts[:n_started_docs] % self._length).astype(np.int32)
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, self._length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(ids)) < n_tokens, self._length
            ),
            pa.ListArray.from_arrays(offsets, self._doc_ids[:n_started_docs]),
            pa.ListArray.from_arrays(offsets, doc_starts),
        ]
        self._ids, self._doc_ids = self._ids[n_tokens:], self._doc_ids[n_started_docs:]
        self._starts = self._starts[n_started_docs:] - n_tokens
        return pa.record_batch(columns, schema=self.schema)


class TokenShard:
    """Random-access reader for the sequences in one shard. Local files are memory-mapped."""

    def __init__(self, uri: str):
        arrow_fs, path = _resolve_filesystem(uri)
        is_local = isinstance(arrow_fs, fs.LocalFileSystem)
        source = pa.memory_map(path) if is_local else arrow_fs.open_input_file(path)
        self._file = pa.ipc.open_file(source)
        last_index = self._file.num_record_batches - 1
        self._batch_rows = len(self._file.get_batch(0))
        self._rows = last_index * self._batch_rows + len(
            self._file.get_batch(last_index)
        )

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views into its batch."""
        batch_index, row = divmod(range(self._rows)[index], self._batch_rows)
        batch = self._file.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield ``(doc_id, token_ids)`` for each document, in stored order."""
        doc_id, segments = None, []
        for batch in map(self._file.get_batch, range(self._file.num_record_batches)):
            n_tokens = batch["attention_mask"].flatten().true_count
            ids = batch["input_ids"].flatten().to_numpy()[:n_tokens]
            rows = pc.list_parent_indices(batch["doc_starts"]).to_numpy()
            offsets = batch["doc_starts"].flatten().to_numpy()
            continuation, *new_segments = np.split(
                ids, rows * batch["input_ids"].type.list_size + offsets
            )
            if segments:
                segments.append(continuation)
            for next_doc_id, segment in zip(
                batch["doc_ids"].flatten().to_pylist(), new_segments
            ):
                if segments:
                    yield doc_id, np.concatenate(segments)
                doc_id, segments = next_doc_id, [segment]
        yield doc_id, np.concatenate(segments)


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer: TokenizerSpec,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_batch: int = SEQUENCES_PER_BATCH,
) -> DataFrame:
    """Write the token ids of all texts in ascending ``doc_id`` order and return the shard table.

    Null or empty texts produce only the end-of-document token, and long texts span multiple
    sequences. Duplicate rows are kept, rows with the same id are ordered deterministically, and
    null ids sort last. An empty input produces no shards. A rerun in the same directory replaces
    the shard table on completion.

    Executors write through PyArrow, so ``output_dir`` must be on a filesystem it supports. The
    number of shuffle partitions determines the number of shards.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(tokenizer)
    root_uri = filesystem.qualified_uri(spark, output_dir)

    def write_shard(batches: Batches) -> Batches:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        shard_id = TaskContext.get().partitionId()
        encoder = load_encoder(spec.value)
        relative_path = f"sequences/{shard_id:06d}-{uuid.uuid4().hex}.arrow"
        arrow_fs, path = _resolve_filesystem(f"{root_uri}/{relative_path}")
        arrow_fs.create_dir(path.rsplit("/", 1)[0])
        packer = _SequencePacker(
            encoder.id_type, sequence_length, sequences_per_batch, spec.value.end_id
        )
        with arrow_fs.open_output_stream(path) as sink, pa.ipc.new_file(
            sink, packer.schema
        ) as writer:
            for batch in chain([first_batch], batches):
                doc_ids = batch["doc_id"]
                for texts in chunk_texts(batch["text"], _ENCODE_CHUNK_BYTES):
                    for packed_batch in packer.add(
                        doc_ids[: len(texts)], encoder.encode(texts)
                    ):
                        writer.write_batch(packed_batch)
                    doc_ids = doc_ids[len(texts) :]
            for packed_batch in packer.finish():
                writer.write_batch(packed_batch)
        yield pa.record_batch(
            {
                "shard": pa.array([shard_id], pa.int32()),
                "file": [relative_path],
                "n_documents": [packer.n_documents],
                "n_tokens": [packer.n_tokens],
                "n_sequences": [-(-packer.n_tokens // sequence_length)],
            }
        )

    sort_keys = [F.asc_nulls_last("doc_id"), "tie"]
    keyed_df = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
    )
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shard_stats_df = map_batches(sorted_df, write_shard, _SHARD_SCHEMA)
    totals_df = running_totals(
        shard_stats_df, [], ["shard"], {"n_tokens": "sum", "n_sequences": "sum"}
    )
    shards_df = totals_df.select(
        *shard_stats_df.columns,
        (F.col("running_n_tokens") - F.col("n_tokens")).alias("first_token"),
        (F.col("running_n_sequences") - F.col("n_sequences")).alias("first_sequence"),
    )
    return Table(spark, output_dir, SHARD_TABLE).replace(shards_df)


def index_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` from the shards.

    ``start`` is the document's global token offset, excluding padding. The checksum is computed
    over its token ids as little-endian unsigned 32-bit integers.
    """
    root_uri = filesystem.qualified_uri(spark, input_dir)
    shards_df = Table(spark, input_dir, SHARD_TABLE).read()

    def iter_index_rows(batches: Batches) -> Iterator[tuple]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = shard["first_token"]
            for doc_id, ids in TokenShard(f"{root_uri}/{shard['file']}").documents():
                yield doc_id, start, len(ids), zlib.crc32(ids.astype("<u4"))
                start += len(ids)

    def read_shards(batches: Batches) -> Batches:
        rows = iter_index_rows(batches)
        while chunk := list(islice(rows, _INDEX_BATCH_ROWS)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=_DOCUMENT_SCHEMA)

    repartitioned_df = shards_df.repartition(max(shards_df.count(), 1), "shard")
    return map_batches(
        repartitioned_df,
        read_shards,
        ", ".join(f"{name} long" for name in _DOCUMENT_SCHEMA.names),
    )
