"""I/O helpers for binary files that tasks write to a shared directory.

Each task attempt writes to unique file names and returns them as rows, which Spark commits once per task. Readers use
those rows as a manifest, so orphaned files from failed or duplicate attempts are never read.
"""

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def unique_file_name(index: int, suffix: str) -> str:
    """Generate a file name that is unique across task attempts."""
    return f"{index:06d}-{uuid.uuid4().hex}{suffix}"


def _resolve_path(folder_uri: str, name: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI, which is unescaped and may use s3a or s3n, to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", f"{folder_uri}/{name}"), safe=":/@")
    )


def create(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, path = _resolve_path(folder_uri, name)
    return filesystem.open_output_stream(path, compression=None)


def open_seekable(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_path(folder_uri, name)
    return filesystem.open_input_file(path)
