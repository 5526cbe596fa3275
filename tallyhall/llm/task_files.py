"""Reaching a shared file system from inside a task."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow import fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system and path for a fully qualified path as Hadoop prints it."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
