"""Intermediate tables and files on the storage that all nodes of a cluster share."""

from __future__ import annotations

from pyarrow import fs

from tenantkit.functions.shipping import ship_by_value
from tenantkit.sources.staging import stage, work_folder

__all__ = ["file_system", "stage", "work_folder"]

ship_by_value(__name__)


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder URI, for tasks that write files of their own format."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[len("file:") :].lstrip("/")
    if "://" not in folder:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder)
