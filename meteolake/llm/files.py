"""Binary files on the cluster's shared storage, written and read by Python workers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, object]]:
    """A file with a name of its own in ``folder``: its path and an output stream.

    Every attempt of a task writes other files, so attempts cannot harm each other; only
    files that a finished job lists belong to its result.
    """
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, local = _open(path)
    system.create_dir(local.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(local, compression=None) as out:
        yield path, out


@contextmanager
def stored_file(path: str) -> Iterator[object]:
    """A seekable input file."""
    system, local = _open(path)
    with system.open_input_file(local) as file:
        yield file
