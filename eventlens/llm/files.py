"""Whole files in a shared folder, written by tasks that may be run again.

A file is written under a temporary name of its own and then renamed, so a reader never
sees half of it, and a second attempt of a task puts the same bytes in the same place.
Folders may be addresses of any store that pyarrow can open, or plain paths (see `resolved`).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def resolved(spark: SparkSession, folder: str) -> str:
    """The address of a folder as Spark reads it: a plain path lies in the cluster's default store."""
    store = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    plain = "://" not in folder and not folder.startswith("file:")
    return store.rstrip("/") + folder if plain and not store.startswith("file:") else folder


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), uri
    store, path = fs.FileSystem.from_uri(uri)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(store, fs.LocalFileSystem) else store), path


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """A file to write, which appears under its name once the block has ended well."""
    store, path = locate(uri)
    folder, _, name = path.rpartition("/")
    store.create_dir(folder, recursive=True)
    temporary = f"{folder}/.{name}.{uuid.uuid4().hex}"
    try:
        with store.open_output_stream(temporary) as out:
            yield out
        store.move(temporary, path)
    except BaseException:
        if store.get_file_info(temporary).type != fs.FileType.NotFound:
            store.delete_file(temporary)
        raise


def read_file(uri: str) -> pa.Buffer:
    """A file's bytes; local files are mapped into memory, not read."""
    store, path = locate(uri)
    return store.open_input_file(path).read_buffer()
