"""Files that tasks write themselves, on any file system that pyarrow can open from its address."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def locate(address: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address such as file:///data/x or s3://bucket/x."""
    if address.startswith("file:/") and not address.startswith("file://"):
        address = "file://" + address[len("file:"):]
    return fs.FileSystem.from_uri(address)


@contextmanager
def committed(address: str) -> Iterator:
    """A stream to write; the file gets its name only when the block ends without an error.

    A task that is lost or runs twice leaves at most a file under a temporary
    name, which no reader looks at.
    """
    store, path = locate(address)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    temporary = f"{path}.{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(temporary, compression=None) as stream:
        yield stream
    store.move(temporary, path)


@contextmanager
def opened(address: str) -> Iterator:
    """A stream to read, without decompression."""
    store, path = locate(address)
    with store.open_input_stream(path, compression=None) as stream:
        yield stream
