"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def holds_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file or a non-empty directory.

    Entries starting with ``_`` or ``.``, such as markers and temporary output, are ignored.
    """
    fs, data_glob = _get_filesystem_and_path(spark, f"{path}/[^_.]*")
    return is_file(spark, path) or bool(fs.globStatus(data_glob))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the Parquet files under ``folder`` as relative paths."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_iter = fs.listFiles(hadoop_path, True)
    prefix = f"{qualify_path(spark, folder)}/"
    paths = []
    while file_iter.hasNext():
        paths.append(file_iter.next().getPath().toString().removeprefix(prefix))
    return [path for path in paths if path.endswith(".parquet")]


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move Parquet files to the same relative paths under ``target``, without overwriting."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    for relative_path in list_data_files(spark, source):
        destination = target_path.suffix(f"/{relative_path}")
        fs.mkdirs(destination.getParent())
        if not fs.rename(source_path.suffix(f"/{relative_path}"), destination):
            raise OSError(
                f"{relative_path} could not be moved from {source} to {target}"
            )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()


class ManagedDirectory:
    """A uniquely named directory that this object creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = f"{prefix}-{uuid4().hex}"
        self._system, self._located = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._located)

    def remove(self, first: str | None = None) -> None:
        """Recursively delete the directory, starting with the marker file ``first`` if given."""
        if first:
            self._system.delete(self._located.suffix(f"/{first}"), False)
        self._system.delete(self._located, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
