"""Files that tasks write and read themselves, in a mounted folder or a store that Arrow has a client for."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def mounted_path(location: str) -> str | None:
    """The operating system's path for an absolute location, or None if it lies in a remote store."""
    match = re.fullmatch(r"(?:file:(?://)?)?(/.*)", location)
    return match[1] if match else None


@contextmanager
def published(location: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name and give it its real one when it is whole.

    A lost task thus leaves nothing that readers see, and a repeated task replaces its own file.
    """
    store, path = _resolve(location)
    folder, _, name = path.rpartition("/")
    hidden = f"{folder}/.{name}.{uuid.uuid4().hex}"
    store.create_dir(folder)
    with store.open_output_stream(
        hidden, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    store.move(hidden, path)


def opened(location: str) -> pa.NativeFile:
    """A seekable stream of a file's bytes."""
    store, path = _resolve(location)
    return store.open_input_file(path)


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    if path := mounted_path(location):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))
