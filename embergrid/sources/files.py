"""Utilities for directories and small marker files on any Hadoop-compatible file system."""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Schema of Spark's `binaryFile` source, which can list files without opening them.
LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, which limits its read parallelism."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    fs, hadoop_path = _get_fs_and_path(spark, path)
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    reader = parquet.ParquetFileReader.open(input_file)
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, so all readers resolve it identically."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    folder, _, name = path.rpartition("/")
    fs, temp_path = _get_fs_and_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _get_fs_and_path(spark, path)[1]):
        raise OSError(
            f"could not create {path}; is another job writing to this folder?"
        )


@dataclass(frozen=True)
class ManagedFolder:
    """A uniquely named directory under ``parent``. This library deletes no other directories."""

    spark: SparkSession
    parent: str
    name: str = field(init=False, default_factory=lambda: uuid.uuid4().hex)

    @property
    def path(self) -> str:
        """The path of the directory."""
        return f"{self.parent}/{self.name}"

    def remove(self) -> None:
        """Recursively delete the directory and everything this run wrote to it."""
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        fs.delete(hadoop_path, True)
