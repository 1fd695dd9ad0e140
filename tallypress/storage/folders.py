"""File and folder helpers for any Hadoop-compatible file system. None of them deletes data."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves the same way on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def supports_non_ascii_names(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder supports non-ASCII file names. For ``file:`` paths this depends on the JVM locale."""
    filename_encoding = getattr(spark._jvm, "java.lang.System").getProperty(
        "sun.jnu.encoding"
    )
    return filename_encoding == "UTF-8" or not get_qualified_uri(
        spark, folder
    ).startswith("file:")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_non_empty_folder(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder exists and is not empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of the entries in a folder, if it exists. Listings are paginated on HDFS and S3."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def glob_relative_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    if not paths:
        return []
    # Fetch all paths as a single string, since every Py4J call is a round trip to the JVM.
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(
        "/".join(path.split("/")[-pattern.count("/") - 1 :])
        for path in joined_paths.split("\0")
    )


def list_folders_with_marker(
    spark: SparkSession, parent: str, marker: str, but_not: str
) -> list[str]:
    """Return the sorted names of the subfolders of ``parent`` that have a ``marker`` file and no ``but_not`` file."""
    included, excluded = (
        {
            path.partition("/")[0]
            for path in glob_relative_paths(spark, parent, f"*/{name}")
        }
        for name in (marker, but_not)
    )
    return sorted(included - excluded)


def create(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``, which must not already exist."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")
