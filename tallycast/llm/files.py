"""Files that tasks write and read themselves, on storage that all executors share."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(
            path.removeprefix("file://").removeprefix("file:")
        )
    return fs.FileSystem.from_uri(path)


def open_file(path: str) -> pa.NativeFile:
    """Open for random access. On a mounted file system the file is memory-mapped."""
    file_system, name = _resolve(path)
    return file_system.open_input_file(name)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write under a hidden name that becomes `path` on success, so a lost task leaves no half file in view."""
    file_system, name = _resolve(path)
    folder = posixpath.dirname(name)
    file_system.create_dir(folder)
    draft = f"{folder}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(draft, name)
