"""Helpers for small text files and folders on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

# Folders allocated by this process. Only these are ever deleted.
_owned_folders: set[str] = set()


def allocate_folder(parent: str, prefix: str = "") -> str:
    """Return a unique path under `parent` that `remove_owned_folders` is allowed to delete."""
    folder = f"{parent}/{prefix}{uuid.uuid4().hex}"
    _owned_folders.add(folder)
    return folder


def remove_owned_folders(spark: SparkSession, folders: Iterable[str]) -> list[str]:
    """Delete and return the subset of `folders` that this process got from `allocate_folder`."""
    owned = [folder for folder in folders if folder in _owned_folders]
    for folder in owned:
        fs, path = _get_filesystem_and_path(spark, folder)
        fs.delete(path, True)
        _owned_folders.remove(folder)
    return owned


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def read_text(spark: SparkSession, file: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, path = _get_filesystem_and_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, file: str, text: str) -> None:
    """Write a text file atomically. The destination must not already exist."""
    fs, path = _get_filesystem_and_path(spark, file)
    _, temp_path = _get_filesystem_and_path(spark, f"{file}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{file} was written by another job")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the file paths, sizes and modification times at `path` without reading contents."""
    files_df = spark.read.format("binaryFile").load(path)
    digest_expr = bit_xor(xxhash64("path", "length", "modificationTime"))
    file_count, digest = files_df.agg(count("*"), digest_expr).first()
    return f"{file_count}:{digest}"


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
