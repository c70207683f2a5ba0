"""Binary files that tasks write to and read from storage which all executors share.

A task writes under a name of its own and reports it in its rows. Callers store those rows
first and then read only files they name, so whatever a lost or repeated task left behind
is never read. Paths may name any file system that pyarrow opens (file, s3, gs, hdfs).
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    path = re.sub(r"^file:/*", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def create(folder: str, suffix: str):
    """A new file with a unique name in ``folder``: its path and an output stream."""
    path = f"{folder}/part-{uuid.uuid4().hex}{suffix}"
    system, name = _resolve(path)
    if isinstance(system, fs.LocalFileSystem):
        system.create_dir(name.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(name, compression=None)


def open_file(path: str):
    """Random access to the file at ``path``."""
    system, name = _resolve(path)
    return system.open_input_file(name)


def local_path(path: str) -> str | None:
    """``path`` on this machine's own mounts, if it can be reached there."""
    system, name = _resolve(path)
    return name if isinstance(system, fs.LocalFileSystem) else None
