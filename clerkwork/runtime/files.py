"""Read and write files by name inside tasks, where Spark's Hadoop file system API is unavailable."""

from __future__ import annotations

import errno
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

_QUALIFIED_PATH = re.compile(
    r"(?P<scheme>[a-z0-9]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)?", re.DOTALL
)
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3"}
_NAME_ERRORS = {errno.EINVAL, errno.EILSEQ, errno.ENAMETOOLONG, errno.EISDIR}


def is_name_error(error: OSError) -> bool:
    """Return whether ``error`` indicates an invalid file name.

    Other errors, such as a full disk, are storage failures and may be transient.
    """
    return error.errno in _NAME_ERRORS


class FolderFiles:
    """Access files under ``root``, a shared folder path as returned by ``folders.qualify``.

    Names are relative to the root and cannot escape it. All failures raise ``OSError``.
    """

    def __init__(self, root: str):
        scheme, authority, path = _QUALIFIED_PATH.fullmatch(root).groups("")
        if scheme == "file":
            self._files, base_path = fs.LocalFileSystem(), ""
        else:
            self._files, base_path = fs.FileSystem.from_uri(
                f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
            )
        self._root = base_path.rstrip("/") + path
        self._last_folder: str | None = None

    def _locate(self, name: str) -> str:
        if "\0" in name or {"", ".", ".."}.intersection(name.split("/")):
            raise OSError(errno.EINVAL, f"Not a name inside the folder: {name!r}")
        return f"{self._root}/{name}"

    def entries(self, folder: str) -> list[fs.FileInfo]:
        """List the direct children of ``folder`` (``''`` for the root). Return an empty list if it is missing."""
        path = self._locate(folder) if folder else self._root
        return self._files.get_file_info(fs.FileSelector(path, allow_not_found=True))

    def info(self, name: str) -> fs.FileInfo:
        return self._files.get_file_info(self._locate(name))

    def open(self, name: str) -> pa.NativeFile:
        return self._files.open_input_file(self._locate(name))

    def read(self, name: str) -> bytes:
        with self.open(name) as stream:
            return stream.read()

    def holds(self, name: str, content: bytes) -> bool:
        return self.info(name).size == len(content) and self.read(name) == content

    @contextmanager
    def writer(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and move it into place, so readers never see a partial file."""
        path = self._locate(name)
        folder = posixpath.dirname(path)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
        if folder != self._last_folder:
            self._files.create_dir(folder)
            self._last_folder = folder
        stream = self._files.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
            self._files.move(temp_path, path)
        except BaseException:
            self._files.delete_file(temp_path)
            raise
