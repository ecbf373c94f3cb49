"""Direct access to shared storage, for files that tasks and trainers open without Spark."""

import os
import re

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and a path within it."""
    path = re.sub(r"^file:(//)?", "", path)
    if "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", path))
