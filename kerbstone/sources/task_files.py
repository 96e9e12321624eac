"""Access to shared storage from Python tasks through PyArrow file systems."""

import re

from pyarrow import fs

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)(?:(\w+):)?(?://([^/]*))?(.*)", path
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), uri_path
    root_uri = f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    filesystem, root = fs.FileSystem.from_uri(root_uri)
    return filesystem, root.rstrip("/") + uri_path
