"""Table storage utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Data files, partition directories, checksums and output committer artifacts.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|\w+=.*|\..*\.crc|_SUCCESS|_temporary|__magic.*|\.spark-staging-.*"
)
# Marker and checksum files, which contain no data, and hidden names that Spark's readers skip.
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")
_HIDDEN_FILE_PATTERN = re.compile(r"_[^=]*|\..*|.*\._COPYING_")

# Config key that stores a local session's scratch directory when no shared one is configured.
_LOCAL_SCRATCH_SETTING = "spark.profilecast.localScratchDir"


class StoredFile(NamedTuple):
    path: str
    size: int
    modified_ms: int
    # Whether Spark's readers skip the file because of its name or a parent directory's name.
    is_hidden: bool


@dataclass(frozen=True)
class Folder:
    """A directory with one subdirectory per table.

    If ``partition`` is set (such as ``"arrival=7"``), each table name resolves to that partition
    of the table, so repeated runs of a job can add to the same tables.
    """

    spark: SparkSession
    root: str
    partition: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Folder:
        """Return a new folder below the shared one that ``spark.checkpoint.dir`` names."""
        return cls(spark, f"{_get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None, prefix: str) -> Folder:
        """Return the folder at ``root``, or a new scratch folder if none is given."""
        return cls(spark, root) if root else cls.scratch(spark, prefix)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}/{self.partition}".rstrip("/")

    def child(self, name: str) -> Folder:
        return Folder(self.spark, self.path(name))

    def partitions(self, column: str) -> list[str]:
        """Return the ``<column>=<number>`` partition names in this folder, sorted numerically."""
        names = [
            name
            for name in list_names(self.spark, self.root)
            if name.startswith(column)
        ]
        return sorted(names, key=lambda name: int(name.removeprefix(f"{column}=")))

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def is_complete(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        return self.spark.read.load(self.path(name), format=file_format, schema=schema)

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(name, schema)
            if self.exists(name)
            else empty_table(self.spark, schema)
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        path = self.path(name)
        create_overwrite_writer(df, path).save(
            path, format=file_format, partitionBy=partition_by
        )
        return self.read(name, df.schema, file_format)

    def append(self, name: str, df: DataFrame) -> None:
        _writer(df, "append").parquet(self.path(name))

    def write_once(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` unless an earlier run completed the table, and return the stored table."""
        return (
            self.read(name, df.schema)
            if self.is_complete(name)
            else self.replace(name, df)
        )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing ``df`` to shared storage, where it survives executor loss."""
    return Folder.scratch(df.sparkSession, prefix).replace("rows", df)


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``path`` contains files Spark did not write."""
    for name in list_names(df.sparkSession, path):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{path} holds {name!r}, so it is not a table to replace"
            )
    return _writer(df, "overwrite")


def path_exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def list_files(spark: SparkSession, path: str) -> list[StoredFile]:
    """Recursively list non-marker files, sorted by path. A missing ``path`` gives an empty list."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    files = []
    pending_dirs = [(hadoop_path, False)] if file_system.exists(hadoop_path) else []
    while pending_dirs:
        directory, is_parent_hidden = pending_dirs.pop()
        for entry in file_system.listStatus(directory):
            full_path = entry.getPath().toString()
            name = full_path.rpartition("/")[2]
            is_hidden = is_parent_hidden or bool(_HIDDEN_FILE_PATTERN.fullmatch(name))
            if entry.isDirectory():
                pending_dirs.append((entry.getPath(), is_hidden))
            elif not _MARKER_FILE_PATTERN.fullmatch(name):
                size = entry.getLen()
                modified_ms = entry.getModificationTime()
                files.append(StoredFile(full_path, size, modified_ms, is_hidden))
    return sorted(files)


def read_bytes(
    spark: SparkSession, path: str, max_bytes: int = 1 << 20, start: int = 0
) -> bytes:
    """Read up to ``max_bytes`` bytes from a file, beginning at offset ``start``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        stream.seek(start)
        return bytes(stream.readNBytes(max_bytes))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(bytearray(content))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names directly under ``path``, or an empty list if it is missing."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def _writer(df: DataFrame, mode: str) -> DataFrameWriter:
    """Force static partition overwrite and ``_SUCCESS`` markers, regardless of cluster defaults."""
    return (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if not spark.conf.get(_LOCAL_SCRATCH_SETTING, None):
        spark.conf.set(_LOCAL_SCRATCH_SETTING, tempfile.mkdtemp(prefix="run-"))
    return spark.conf.get(_LOCAL_SCRATCH_SETTING)
