"""Files that tasks write to and range-read from the shared storage of the cluster."""

from __future__ import annotations

import os
import uuid

from pyarrow import fs


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS, S3, GCS) and the path in it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else os.path.abspath(path))


def new_file(folder: str, suffix: str) -> str:
    """A name that no other attempt of any task uses. Files of lost attempts are in no manifest and are ignored."""
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def create(path: str):
    """An output stream of a new file, with its folder made where the storage has folders."""
    system, name = opened(path)
    system.create_dir(os.path.dirname(name), recursive=True)
    return system.open_output_stream(name, compression=None)


def open_input(path: str):
    """A random-access input of a file."""
    system, name = opened(path)
    return system.open_input_file(name)
