"""Hadoop FileSystem helpers that work on any location Spark can read, using its credentials."""

from contextlib import closing

from pyspark.sql import SparkSession


def _open(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    filesystem, path = _open(spark, location)
    return filesystem.exists(path)


def is_directory(spark: SparkSession, location: str) -> bool:
    """Return whether an existing location is a directory."""
    filesystem, path = _open(spark, location)
    return filesystem.getFileStatus(path).isDirectory()


def is_empty_directory(spark: SparkSession, location: str) -> bool:
    """Return whether an existing location is an empty directory."""
    filesystem, path = _open(spark, location)
    return len(filesystem.listStatus(path)) == 0


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    filesystem, path = _open(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or ()
    )


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths matching a glob pattern."""
    filesystem, path = _open(spark, pattern)
    return len(filesystem.globStatus(path) or ())


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the location's absolute path, without scheme or host."""
    filesystem, path = _open(spark, location)
    return filesystem.makeQualified(path).toUri().getPath().rstrip("/")


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the URI with its scheme and host, so it resolves identically on every node."""
    filesystem, path = _open(spark, location)
    return filesystem.makeQualified(path).toUri().toString()


def fingerprint_path(spark: SparkSession, location: str) -> str:
    """Return a fingerprint that changes when files under the path are added, removed or resized."""
    filesystem, path = _open(spark, location)
    status = filesystem.getFileStatus(path)
    summary = filesystem.getContentSummary(path)
    return (
        f"{status.getPath().toString()} {status.getModificationTime()} "
        f"{summary.getFileCount()} {summary.getLength()}"
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    filesystem, path = _open(spark, location)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_first_line(spark: SparkSession, location: str) -> str:
    """Read the first line of a possibly compressed UTF-8 file, or "" if the file is empty."""
    filesystem, path = _open(spark, location)
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        hadoop_conf
    ).getCodec(path)
    with closing(filesystem.open(path)) as stream:
        reader = jvm.java.io.InputStreamReader(
            stream if codec is None else codec.createInputStream(stream), "UTF-8"
        )
        return jvm.java.io.BufferedReader(reader).readLine() or ""


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, contents: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    filesystem, path = _open(spark, location)
    temp_path = path.suffix(".draft")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(contents)
    if not filesystem.rename(temp_path, path):
        raise OSError(f"Could not create {location}")


def create_temp_directory(spark: SparkSession, location: str) -> None:
    """Create a new directory that is deleted when the Spark application exits."""
    filesystem, path = _open(spark, location)
    if filesystem.exists(path):
        raise FileExistsError(location)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)


def remove_temp_directory(spark: SparkSession, location: str) -> None:
    """Delete a directory from ``create_temp_directory`` early. No-op for any other location."""
    filesystem, path = _open(spark, location)
    if filesystem.cancelDeleteOnExit(path):
        filesystem.delete(path, True)
