"""File access under a root directory, on any file system supported by PyArrow."""

import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs

from barlake.session import URI_SCHEME_PATTERN

COPY_BUFFER_BYTES = 8 << 20

# Characters that Spark's file sources treat as hidden-file markers, globs or scheme separators.
_UNSAFE_CHAR_PATTERN = r"(?<![^/])[._]|(?<=\._COPYING)_|[*?:\[\]{}\\\x00-\x1f]"
_EMPTY_SEGMENT_PATTERN = r"(?<![^/])(?![^/])"


class FileTree:
    """A root directory, given as a local path or URI, whose files are accessed by relative path.

    Paths are derived from data, so they must not escape the root. Segments that are not valid
    file names (empty, ``.`` or ``..``) are stored with a ``%`` prefix and listed without it.
    """

    def __init__(self, root: str):
        self.root = str(root).rstrip("/")
        scheme = re.match(URI_SCHEME_PATTERN, self.root)
        if scheme and scheme[1].lower() != "file":
            # A scheme that PyArrow does not support raises here instead of falling back to local.
            location = re.sub("^/(?!/)", "///", self.root[scheme.end() :])
            uri = f"{re.sub('^s3[an]$', 's3', scheme[1].lower())}:{location}"
            self._fs, self._base = fs.FileSystem.from_uri(uri)
        else:
            self._fs = fs.LocalFileSystem()
            self._base = os.path.abspath(re.sub("(?i)^file:(//)?", "", self.root))
            self.root = f"file:{self._base}"

    def uri(self, path: str) -> str:
        """Return the full URI of a path, for use with Spark's readers and writers."""
        return f"{self.root}/{self._stored_name(path)}"

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.get_file_info(self._locate(path)).type != fs.FileType.NotFound

    def size(self, path: str) -> int | None:
        """Return the file size in bytes, or ``None`` if the file does not exist."""
        info = self._fs.get_file_info(self._locate(path))
        return info.size if info.is_file else None

    def entries(
        self, directory: str | None = None, recursive: bool = False
    ) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield the relative path and file info of each entry in a directory (default: root)."""
        base_dir = self._base if directory is None else self._locate(directory)
        selector = fs.FileSelector(base_dir, allow_not_found=True, recursive=recursive)
        for info in self._fs.get_file_info(selector):
            yield self._given_name(info.path[len(self._base) + 1 :]), info

    def text(self, path: str) -> str | None:
        """Read a small text file, or return ``None`` if it does not exist."""
        if self.size(path) is None:
            return None
        with self.open(path) as source:
            return source.read().decode()

    def set_text(self, path: str, text: str) -> None:
        """Atomically write a small text file, overwriting any existing one."""
        with self.replace(path) as sink:
            sink.write(text.encode())

    def copy_from(self, source: "FileTree", source_path: str, target_path: str) -> None:
        """Atomically copy a file from another tree, overwriting any existing one."""
        with source.open(source_path) as source_file, self.replace(target_path) as sink:
            shutil.copyfileobj(
                source_file, sink, min(source_file.size() + 1, COPY_BUFFER_BYTES)
            )

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for reading."""
        return self._fs.open_input_file(self._locate(path))

    @contextmanager
    def replace(self, path: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and move it into place once the write completes.

        Readers and retried tasks see either the old file or the new one, never a partial write.
        """
        target_path = self._locate(path)
        parent_dir = posixpath.dirname(target_path)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
        self._fs.create_dir(parent_dir)
        try:
            with self._fs.open_output_stream(temp_path, compression=None) as stream:
                yield stream
            self._fs.move(temp_path, target_path)
        except BaseException:
            with suppress(OSError):
                self._fs.delete_file(temp_path)
            raise

    def _locate(self, path: str) -> str:
        return f"{self._base}/{self._stored_name(path)}"

    def _stored_name(self, path: str) -> str:
        return re.sub(r"(?<![^/])(?=%*\.{0,2}(?![^/]))", "%", path)

    def _given_name(self, path: str) -> str:
        return re.sub(r"(?<![^/])%(?=%*\.{0,2}(?![^/]))", "", path)


class SparkSafeFileTree(FileTree):
    """A file tree that percent-encodes unsafe characters so that Spark can read every file."""

    def _stored_name(self, path: str) -> str:
        escaped = re.sub(
            f"%|{_UNSAFE_CHAR_PATTERN}", lambda match: f"%{ord(match[0]):02X}", path
        )
        return re.sub(_EMPTY_SEGMENT_PATTERN, "%", escaped)

    def _given_name(self, path: str) -> str:
        return "/".join(
            "" if segment == "%" else unquote(segment) for segment in path.split("/")
        )
