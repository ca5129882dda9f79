"""Opening binary files from inside tasks, on any storage that pyarrow knows."""

from __future__ import annotations

import re

from pyarrow import fs


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))
