"""Files that tasks write and read themselves, in a folder that all executors share.

A path is absolute, or a URI of a store that Arrow knows: ``file``, ``hdfs``, ``viewfs``, ``s3``,
``s3a``, ``gs`` or ``abfs``. This module imports nothing from the rest of the package, so that it
can travel to executors inside a task.
"""

import posixpath
import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_LOCAL_PATH_PATTERN = re.compile(r"(?:file:(?://)?)?(/.*)", re.DOTALL)


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing, making its folder if need be."""
    file_system, name = _resolve(path)
    file_system.create_dir(posixpath.dirname(name))
    return file_system.open_output_stream(name, compression=None)


def open_file(path: str, mapped: bool = False) -> pa.NativeFile:
    """Open a file for reading; a ``mapped`` one is read without copying, if it is mounted."""
    file_system, name = _resolve(path, mapped)
    return file_system.open_input_file(name)


def list_files(folder: str) -> list[str]:
    """The sorted paths of the files in a folder, none if it does not exist."""
    file_system, name = _resolve(folder)
    entries = file_system.get_file_info(fs.FileSelector(name, allow_not_found=True))
    return sorted(f"{folder}/{entry.base_name}" for entry in entries)


def supports_durable_flush(path: str) -> bool:
    """Whether what was flushed to a file outlives its writer. In an object store it does not."""
    return _resolve(path)[0].type_name in ("local", "hdfs")


def _resolve(path: str, mapped: bool = False) -> tuple[fs.FileSystem, str]:
    if mounted := _LOCAL_PATH_PATTERN.fullmatch(path):
        return fs.LocalFileSystem(use_mmap=mapped), mounted[1]
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@="))
