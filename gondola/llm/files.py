"""Binary files in any store that pyarrow can open: a local or shared folder, S3, GCS or HDFS."""

from __future__ import annotations

import posixpath
import re
import uuid

import pyarrow as pa
from pyarrow import fs


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def open_input(path: str) -> pa.NativeFile:
    """A file for reading at any position."""
    system, name = _resolve(path)
    return system.open_input_file(name)


def create(path: str) -> pa.NativeFile:
    """A new file, with its folder."""
    system, name = _resolve(path)
    system.create_dir(posixpath.dirname(name), recursive=True)
    return system.open_output_stream(name)


def attempt_name(number: int, ending: str) -> str:
    """A file name for one attempt of a task: a repeated task never writes to the file of an earlier one."""
    return f"part-{number:05d}-{uuid.uuid4().hex[:12]}{ending}"
