"""Read and write small files (settings, manifests, weights) on any Spark-supported file system."""

import errno
import json
import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_CHUNK_BYTES = 16 * 2**20


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, excluding those Spark treats as hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raises ``FileExistsError`` if the target exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    try:
        moved = fs.rename(_resolve_hadoop_path(spark, source)[1], target_path)
    except Py4JJavaError as error:
        raise OSError(f"could not move {source} to {target}") from error
    if not moved:
        error_type = FileExistsError if fs.exists(target_path) else OSError
        raise error_type(f"could not move {source} to {target}")


def _commit_file(spark: SparkSession, temp_path: str, path: str) -> None:
    """Commit a temporary file to its final path. Exactly one concurrent writer succeeds.

    An HDFS rename fails if the target exists. A local rename would overwrite it, so a hard link is
    used instead.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    if fs.getUri().getScheme() == "file":
        try:
            os.link(
                hadoop_path.toUri().getPath(),
                _resolve_hadoop_path(spark, path)[1].toUri().getPath(),
            )
        except OSError as error:
            if error.errno not in (errno.EPERM, errno.ENOSYS, errno.EOPNOTSUPP):
                raise
        else:
            fs.delete(hadoop_path, False)
            return
    move(spark, temp_path, path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    content_df = spark.read.format("binaryFile").load(path).select("content")
    return content_df.toArrow()["content"][0].as_py()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raises ``FileExistsError`` if it exists."""
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        for start in range(0, len(content), _CHUNK_BYTES):
            stream.write(content[start : start + _CHUNK_BYTES])
    finally:
        stream.close()
    _commit_file(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        stream = fs.open(hadoop_path)
    except Py4JJavaError as error:
        raise (OSError if fs.exists(hadoop_path) else FileNotFoundError)(
            path
        ) from error
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_bytes(spark, path, json.dumps(value).encode())


def make_directory(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named subdirectory of ``parent`` and delete that subdirectory on exit."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
