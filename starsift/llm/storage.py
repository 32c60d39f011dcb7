"""Access to shared storage from Python workers."""

import os
import re

from pyarrow import fs


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow file system and the path within it."""
    if not re.match(r"[a-z][a-z0-9+.-]*:/", path) or path.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", path))
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
