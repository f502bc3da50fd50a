"""Files that tasks write to and read from shared storage."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as Spark writes it, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def attempt_name(folder: str, name: str) -> str:
    """A name that no other attempt at the same task uses."""
    return f"{folder}/{name}-{uuid.uuid4().hex}"
