"""Files that tasks write to and read from a folder all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (``file:``, ``hdfs:``, ``s3:``, ...) and the path on it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def fresh(folder: str, kind: str) -> tuple[fs.FileSystem, str]:
    """A new file's place. Each attempt of a task gets its own, so a repeated or lost task harms no other's file."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    return system, f"{path}/{uuid.uuid4().hex}.{kind}"
