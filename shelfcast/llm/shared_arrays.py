"""Number arrays as raw files in the shared folder, memory-mapped where they are read."""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache

import numpy as np
from pyarrow import fs


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write ``values`` to ``folder/name``; a repeated task replaces the file by an equal one."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    draft = f"{path}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(np.ascontiguousarray(values).view(np.uint8).data)
    store.move(draft, f"{path}/{name}")


@lru_cache(maxsize=4096)
def map_array(folder: str, name: str, kind: str | np.dtype) -> np.ndarray:
    """The array saved under this name.  Files outside the local file system are first copied to an
    unnamed temporary file, which disappears with the worker."""
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    if not store.get_file_info(path).size:
        return np.zeros(0, dtype=kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    copy = tempfile.TemporaryFile()
    with store.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            copy.write(block)
    copy.flush()
    return np.memmap(copy, dtype=kind, mode="r")
