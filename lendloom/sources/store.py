"""Output tables with atomic commits, safe against job failures and retries.

A table is a directory of numbered commits, such as ``000003-append-batch7``. Each commit is one
plain Parquet write that becomes visible only once ``_commit.json`` is written next to the data.
Nothing is overwritten or deleted, so readers see the previous version until a write completes.
A table supports only one writer at a time.
"""

import json
import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendloom import filesystem
from lendloom.operators.grouping import Keys, key_list
from lendloom.operators.joins import lookup_join
from lendloom.operators.reshape import union_by_name
from lendloom.scratch import output_folder

log = logging.getLogger(__name__)

COMMIT_METADATA_FILE = "_commit.json"
UPSERTS_BEFORE_COMPACTION = 32

CommitMetadata = Mapping[str, Any] | None

_COMMIT_NAME_PATTERN = re.compile(r"(\d+)-(replace|append|upsert|snapshots)(?:-(.*))?")
_LABEL_PATTERN = re.compile(r"[\w.+-]*")


class Commit(NamedTuple):
    """A single write to a table."""

    number: int
    kind: str
    label: str
    path: str

    def record(self, spark: SparkSession) -> dict[str, Any]:
        """Read the commit metadata: schema, table keys or cutoff column, and the writer's ``notes``.

        Replace commits also include ``rows`` and ``columns`` counts.
        """
        return json.loads(
            filesystem.read_text(spark, f"{self.path}/{COMMIT_METADATA_FILE}")
        )


def _parse_commit_paths(paths: Iterable[str]) -> list[Commit]:
    return sorted(
        Commit(int(match[1]), match[2], match[3] or "", path)
        for path in paths
        if (match := _COMMIT_NAME_PATTERN.fullmatch(path.rsplit("/", 1)[-1]))
    )


class Table:
    """A table that supports full replacement and appends."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.name = name
        self.path = f"{folder.rstrip('/')}/{name}"
        self._layout: dict[str, Any] = {}

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        metadata_paths = filesystem.glob(
            self.spark, f"{self.path}/*/{COMMIT_METADATA_FILE}"
        )
        return _parse_commit_paths(path.rsplit("/", 1)[0] for path in metadata_paths)

    def exists(self) -> bool:
        """Return whether the table has any completed commits."""
        return bool(self.commits())

    def has(self, label: str) -> bool:
        """Return whether a completed commit has this label."""
        return any(commit.label == label for commit in self.commits())

    def notes(self) -> dict[str, Any]:
        """Return the latest commit's custom metadata, such as the input it consumed."""
        commits = self.commits()
        return (commits[-1].record(self.spark).get("notes") or {}) if commits else {}

    def read(self) -> DataFrame:
        """Read the current table version. Later commits do not affect the returned DataFrame."""
        return self._scan(self._current())

    def replace(
        self,
        df: DataFrame,
        label: str = "",
        notes: CommitMetadata = None,
        **options: int | str,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored data.

        ``options`` are passed to Spark's Parquet writer.
        """
        return self._scan([self._write(df, "replace", label, notes, **options)])

    def append(self, df: DataFrame, label: str, **options: int | str) -> None:
        """Append rows idempotently, skipping the write if this label is already committed."""
        if not self.has(label):
            self._write(df, "append", label, **options)

    def superseded(self) -> list[str]:
        """Return commit directories that new readers no longer use and a retention policy can expire."""
        oldest_active_number = self._current()[0].number
        return [
            commit.path
            for commit in self._attempts()
            if commit.number < oldest_active_number
        ]

    def _attempts(self) -> list[Commit]:
        return _parse_commit_paths(filesystem.glob(self.spark, f"{self.path}/*"))

    def _current(self) -> list[Commit]:
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"No finished write in {self.path}")
        base_number = max(
            (commit.number for commit in commits if commit.kind == "replace"), default=0
        )
        return [commit for commit in commits if commit.number >= base_number]

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = StructType.fromJson(commits[-1].record(self.spark)["schema"])
        return self.spark.read.schema(schema).parquet(
            *(commit.path for commit in commits)
        )

    def _next_number(self) -> int:
        return 1 + max((commit.number for commit in self._attempts()), default=0)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        notes: CommitMetadata = None,
        **options: int | str,
    ) -> Commit:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label may hold only letters, digits and '_.+-', not {label!r}"
            )
        number = self._next_number()
        path = f"{self.path}/{number:06d}-{kind}" + (f"-{label}" if label else "")
        df.write.save(path, "parquet", **options)
        metadata = {"schema": df.schema.jsonValue(), "notes": notes, **self._layout}
        if kind == "replace":
            row_count = self.spark.read.schema(df.schema).parquet(path).count()
            metadata |= {"rows": row_count, "columns": len(df.columns)}
            log.info("Stored %s: %d rows, %d columns", path, row_count, len(df.columns))
        filesystem.write_text(
            self.spark, f"{path}/{COMMIT_METADATA_FILE}", json.dumps(metadata)
        )
        return Commit(number, kind, label, path)


class KeyedTable(Table):
    """A merge-on-read table that also supports upserts and deletes by key.

    An upsert writes only the changed rows, which readers merge with the base data. Changes are
    periodically compacted into a new base to keep reads cheap.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str, keys: Keys):
        super().__init__(spark, folder, name)
        self.keys = self._layout["keys"] = key_list(keys)

    def upsert(
        self,
        rows: DataFrame,
        label: str = "",
        delete_where: Column | None = None,
        notes: CommitMetadata = None,
    ) -> None:
        """Replace all stored rows for each incoming key; rows matching ``delete_where`` are deletes.

        A labelled upsert is idempotent: it is skipped if the label is already committed.
        """
        if label and self.has(label):
            return
        metadata_columns = {
            "_deleted": F.lit(False) if delete_where is None else delete_where,
            "_commit": F.lit(self._next_number()),
        }
        self._write(rows.withColumns(metadata_columns), "upsert", label, notes)
        if len(self._current()) > UPSERTS_BEFORE_COMPACTION:
            self.replace(self._merged(), label, notes)

    def read(self, with_deletions: bool = False) -> DataFrame:
        """Read the current rows, including tombstones for deleted keys if ``with_deletions`` is set."""
        merged_df = self._merged()
        if "_deleted" in merged_df.columns and not with_deletions:
            merged_df = merged_df.where("_deleted IS NOT TRUE")
        return merged_df.drop("_deleted")

    def _merged(self) -> DataFrame:
        commits = self._current()
        base_commits = [commit for commit in commits if commit.kind != "upsert"]
        upsert_commits = [commit for commit in commits if commit.kind == "upsert"]
        if not upsert_commits:
            return self._scan(base_commits)
        changes_df = latest_df = self._scan(upsert_commits)
        if len(upsert_commits) > 1:
            recency_window = Window.partitionBy(*self.keys).orderBy(F.desc("_commit"))
            latest_df = changes_df.withColumn(
                "_age", F.rank().over(recency_window)
            ).where("_age = 1")
        latest_df = latest_df.drop("_commit", "_age")
        if not base_commits:
            return latest_df
        unchanged_df = lookup_join(
            self._scan(base_commits),
            changes_df.select(self.keys),
            self.keys,
            "left_anti",
        )
        return union_by_name([latest_df, unchanged_df])


class SnapshotTable(Table):
    """A table partitioned by an integer cutoff, where each snapshot can be replaced independently."""

    def __init__(self, spark: SparkSession, folder: str, name: str, cutoff_column: str):
        super().__init__(spark, folder, name)
        self.cutoff_column = self._layout["cutoff_column"] = cutoff_column

    def cutoffs(self) -> set[int]:
        """Return the cutoffs that have a committed snapshot, including empty snapshots."""
        return set(self._latest_commits())

    def replace_snapshots(self, df: DataFrame, cutoffs: Iterable[int]) -> None:
        """Replace the snapshots for the given cutoffs with ``df``, leaving the others unchanged."""
        self._write(
            df, "snapshots", "_".join(map(str, cutoffs)), partitionBy=self.cutoff_column
        )

    def read(self) -> DataFrame:
        """Read the latest snapshot for each cutoff."""
        cutoffs_by_commit: dict[Commit, list[int]] = {}
        for cutoff, commit in self._latest_commits().items():
            cutoffs_by_commit.setdefault(commit, []).append(cutoff)
        if not cutoffs_by_commit:
            raise FileNotFoundError(f"No finished snapshot in {self.path}")
        snapshots_df = union_by_name(
            self._scan([commit]).where(F.col(self.cutoff_column).isin(cutoffs))
            for commit, cutoffs in cutoffs_by_commit.items()
        )
        return snapshots_df.select(
            self.cutoff_column, *snapshots_df.drop(self.cutoff_column).columns
        )

    def superseded(self) -> list[str]:
        """Return commit directories whose snapshots have all been replaced."""
        active_commits = set(self._latest_commits().values())
        return [
            commit.path for commit in self.commits() if commit not in active_commits
        ]

    def _latest_commits(self) -> dict[int, Commit]:
        return {
            int(cutoff): commit
            for commit in self.commits()
            for cutoff in commit.label.split("_")
        }


def read_stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a ``Table``, ``KeyedTable`` or ``SnapshotTable``, or return None if it has no commits."""
    table = Table(spark, folder, name)
    commits = table.commits()
    if not commits:
        return None
    metadata = commits[-1].record(spark)
    if "keys" in metadata:
        table = KeyedTable(spark, folder, name, metadata["keys"])
    elif "cutoff_column" in metadata:
        table = SnapshotTable(spark, folder, name, metadata["cutoff_column"])
    return table.read()


def publish(
    df: DataFrame, output_dir: str | None, name: str, notes: CommitMetadata = None
) -> DataFrame:
    """Write a job's result, replacing any previous output, and return the stored data."""
    spark = df.sparkSession
    return Table(spark, output_folder(spark, output_dir), name).replace(df, notes=notes)


def get_current_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the current version's Parquet directory, for tools that do not support the commit layout."""
    commits = Table(spark, folder, name)._current()
    if [commit.kind for commit in commits] != ["replace"]:
        raise ValueError(f"The rows of {name} lie in several commits; use read_table")
    return commits[0].path


def cluster_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort so each file and row group covers a narrow range of the first key."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def bloom_filter_options(key: str) -> dict[str, str]:
    """Return Parquet Bloom filter options so lookups on an unsorted key can skip row groups."""
    return {
        f"parquet.bloom.filter.enabled#{key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
