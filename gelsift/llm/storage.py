"""Binary files in the shared folder.

They land under the folder that all executors share (see ``gelsift.session``), never in
a machine's own temporary folder, so a lost executor loses nothing that was written.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path for a folder or file written as a URI or an absolute path."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write_once(folder: str, suffix: str) -> tuple[str, fs.FileSystem, str]:
    """Name a new file in ``folder`` that no other task attempt can be writing.

    The caller reports the name in its output rows. Spark keeps the rows of one attempt only,
    so files of failed or repeated attempts are never listed and never read.
    """
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, store, f"{path}/{name}"
