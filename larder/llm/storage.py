"""Files that tasks write and read below the session's shared folder, on any store Arrow knows."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def new_file(folder: str, suffix: str) -> str:
    """A name that no other attempt of a task takes; a failed attempt's file is never referred to."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def create(uri: str):
    store, path = _resolve(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def reopen(uri: str):
    """A file open for reads at any position."""
    store, path = _resolve(uri)
    return store.open_input_file(path)
