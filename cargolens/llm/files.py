"""Binary files in the cluster's shared storage, written and read by tasks.

Paths are URIs or absolute paths of any file system that Arrow knows (local and
mounted folders, HDFS, and the usual object stores).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow import fs as arrow_fs
from pyspark import TaskContext


@contextmanager
def new_file(folder: str, name: str) -> Iterator[NativeFile]:
    """A file that appears under its name only when it is complete.

    Every attempt of a task writes its own file first, so a repeated or lost
    attempt leaves no partial file behind that name.
    """
    store, path = arrow_fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    attempt = f"{path}/_attempt-{TaskContext.get().taskAttemptId()}-{name}"
    with store.open_output_stream(attempt, compression=None) as out:
        yield out
    store.move(attempt, f"{path}/{name}")


def open_file(folder: str, name: str) -> NativeFile:
    """An existing file, for reads at any position."""
    store, path = arrow_fs.FileSystem.from_uri(folder)
    return store.open_input_file(f"{path}/{name}")
