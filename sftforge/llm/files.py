"""Binary files written and read by tasks, on any store that pyarrow opens by URI."""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of a URI or an absolute local path."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1)) if ":" in uri.partition("/")[0] else (fs.LocalFileSystem(), os.path.abspath(uri))


@contextmanager
def new_file(folder: str, suffix: str):
    """Create a file of a unique name in ``folder``; yields its path and an output stream.

    A task that runs again writes another file. The rows that the task returns name the one that counts.
    """
    name = f"{folder}/part-{uuid.uuid4().hex}{suffix}"
    store, path = open_store(name)
    store.create_dir(os.path.dirname(path), recursive=True)
    with store.open_output_stream(path, compression=None) as out:
        yield name, out


def open_stream(uri: str) -> BinaryIO:
    store, path = open_store(uri)
    return store.open_input_stream(path, compression=None)


def open_random(uri: str) -> BinaryIO:
    store, path = open_store(uri)
    return store.open_input_file(path)
