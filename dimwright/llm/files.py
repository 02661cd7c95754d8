"""Files that tasks write and read themselves, in any store that Arrow can open.

A task names its files after itself with a random part, so a repeated or lost
attempt never touches the files of another.  What counts is the list of files
that Spark commits: a file of an attempt that Spark did not accept is in no
list and is never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


#: Tasks that read a list of files; from a longer list, each reads several.
MAX_TASKS = 100_000


def new_file(folder: str, suffix: str) -> str:
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path and the path in it; Spark's name for S3 is another than Arrow's."""
    return fs.FileSystem.from_uri(f"s3://{path[6:]}" if path.startswith("s3a://") else path)


def open_output(path: str):
    store, inner = _store(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner, compression=None)


def open_input(path: str):
    """A seekable file."""
    store, inner = _store(path)
    return store.open_input_file(inner)
