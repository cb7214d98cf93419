"""Flat binary files of token ids in any file system that Spark's folders may lie in."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs

END_OF_DOCUMENT = 50256


def item_type(largest: int) -> np.dtype:
    """The little-endian unsigned integers that hold ids up to ``largest``."""
    return np.dtype("<u2" if largest < 1 << 16 else "<u4")


def create(folder: str, prefix: str) -> tuple[str, pa.NativeFile]:
    """Open a new file with a name of its own, so that a task that runs again never meets its first attempt's."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{prefix}-{uuid.uuid4().hex}.bin"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}")


def finish(made: str, path: str) -> None:
    """Give a complete file its final name; of several attempts at one file, which are all equal, the last stays."""
    system, old = fs.FileSystem.from_uri(made)
    system.move(old, fs.FileSystem.from_uri(path)[1])


def read(path: str, offset: int, size: int) -> bytes:
    """``size`` bytes from ``offset``, or fewer at the end of the file."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        return file.read_at(size, offset)
