"""Direct file system access for operations that Spark's readers and writers do not support.

Spark generates its own output file names and skips input files that are empty or start with ``_``,
whereas feature files and the report have fixed names.
"""

from __future__ import annotations

import math
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, suppress
from dataclasses import dataclass, field, replace
from functools import lru_cache
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from pelage.settings import MB

TEMP_FILE_PREFIX = ".pelage-unfinished-"

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Object stores publish a file atomically on close. Other file systems need a temporary file and a rename.
_OBJECT_STORES = {"s3", "s3a", "s3n", "gs"}
_BYTES_PER_CALL = 4 * MB


def escape_glob_path(path: object) -> str:
    """Escape a path for Spark's readers, which would treat ``run[1]`` as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class Entry(NamedTuple):
    """A file or folder in a listing. Only the name is known if its metadata has not been fetched."""

    name: str
    is_folder: bool | None = None
    n_bytes: int = 0
    modified_ns: int = 0


@dataclass(frozen=True)
class Location:
    """A fully qualified file or folder path that resolves identically in Spark and on every Python worker."""

    scheme: str
    authority: str
    path: str

    @staticmethod
    def of(spark: SparkSession, path: str) -> Location:
        """Resolve ``path`` as Spark does, using the default file system if it has no scheme."""
        hadoop = spark._jvm.org.apache.hadoop.fs
        hadoop_path = hadoop.Path(path)
        filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        uri = filesystem.makeQualified(hadoop_path).toUri()
        uri_parts = (uri.getScheme(), uri.getAuthority() or "", uri.getPath())
        return (
            Location(*uri_parts)
            if uri_parts[0] == "file"
            else _HadoopLocation(*uri_parts, hadoop, filesystem)
        )

    def __str__(self) -> str:
        return f"{self.scheme}://{self.authority}{self.path}"

    def __truediv__(self, relative_path: str) -> Location:
        if relative_path.startswith("/") or ".." in relative_path.split("/"):
            raise ValueError(f"{relative_path!r} would lie outside {self}")
        return replace(self, path=posixpath.join(self.path, relative_path))

    def exists(self) -> bool:
        filesystem, path = self._in_arrow()
        return filesystem.get_file_info(path).type != fs.FileType.NotFound

    def is_folder(self) -> bool:
        filesystem, path = self._in_arrow()
        return filesystem.get_file_info(path).type == fs.FileType.Directory

    def as_file(self) -> Entry | None:
        """Return this file's entry, or None if the path is a folder or does not exist."""
        filesystem, path = self._in_arrow()
        info = filesystem.get_file_info(path)
        return _entry_from_file_info(info) if info.is_file else None

    def children(self, inspected: float = math.inf) -> Iterator[Entry]:
        """Yield the entries of this folder, or nothing if there is no such folder.

        Local file systems need one ``stat`` call per entry, so only the first ``inspected`` get metadata.
        """
        if not self.is_folder():
            return
        filesystem, path = self._in_arrow()
        if self.scheme == "file":
            # Unlike Arrow, os.scandir does not load the full listing into memory.
            with os.scandir(path) as entries:
                for index, entry in enumerate(entries):
                    if index >= inspected:
                        yield Entry(entry.name)
                        continue
                    with suppress(FileNotFoundError):
                        stat_result = entry.stat()
                        yield Entry(
                            entry.name,
                            entry.is_dir(),
                            stat_result.st_size,
                            stat_result.st_mtime_ns,
                        )
        else:
            yield from map(
                _entry_from_file_info, filesystem.get_file_info(fs.FileSelector(path))
            )

    def open(self) -> pa.NativeFile:
        filesystem, path = self._in_arrow()
        return filesystem.open_input_file(path)

    def read(self) -> bytes:
        with self.open() as stream:
            return stream.read()

    def write(self, chunks: Iterable[bytes]) -> None:
        """Write this file atomically. Readers see the old or the new content, never a partial write."""
        if self.scheme in _OBJECT_STORES:
            self._fill(chunks)
            return
        folder = replace(self, path=posixpath.dirname(self.path))
        temp_file = folder / (TEMP_FILE_PREFIX + uuid.uuid4().hex)
        temp_file._fill(chunks)
        temp_file._rename(self)

    def _fill(self, chunks: Iterable[bytes]) -> None:
        filesystem, path = self._in_arrow()
        if self.scheme not in _OBJECT_STORES:
            filesystem.create_dir(posixpath.dirname(path))
        with filesystem.open_output_stream(path, compression=None) as stream:
            stream.writelines(chunks)

    def _rename(self, target: Location) -> None:
        filesystem, path = self._in_arrow()
        filesystem.move(path, target._in_arrow()[1])

    def _in_arrow(self) -> tuple[fs.FileSystem, str]:
        filesystem, root = _get_filesystem(self.scheme, self.authority)
        return filesystem, root + self.path


@dataclass(frozen=True)
class _HadoopLocation(Location):
    """A location backed by the session's Hadoop file systems, so it can access any path Spark can.

    Python workers have no JVM, so it is pickled as a plain :class:`Location`.
    """

    hadoop: Any = field(compare=False)
    system: Any = field(compare=False)

    def __reduce__(self) -> tuple:
        return Location, (self.scheme, self.authority, self.path)

    def exists(self) -> bool:
        return self.system.exists(self._in_hadoop())

    def is_folder(self) -> bool:
        return self.system.isDirectory(self._in_hadoop())

    def children(self, inspected: float = math.inf) -> Iterator[Entry]:
        if self.is_folder():
            for status in self.system.listStatus(self._in_hadoop()):
                name = status.getPath().getName()
                modified_ns = status.getModificationTime() * 10**6
                yield Entry(name, status.isDirectory(), status.getLen(), modified_ns)

    def open(self) -> pa.NativeFile:
        with closing(self.system.open(self._in_hadoop())) as stream:
            return pa.BufferReader(
                b"".join(iter(lambda: stream.readNBytes(_BYTES_PER_CALL), b""))
            )

    def _fill(self, chunks: Iterable[bytes]) -> None:
        with closing(self.system.create(self._in_hadoop())) as stream:
            for chunk in chunks:
                for offset in range(0, len(chunk), _BYTES_PER_CALL):
                    stream.write(bytes(chunk[offset : offset + _BYTES_PER_CALL]))

    def _rename(self, target: Location) -> None:
        if not target.exists() and self.system.rename(
            self._in_hadoop(), target._in_hadoop()
        ):
            return
        # Only FileContext can rename over an existing file. Both options, NONE and OVERWRITE, are passed.
        context = self.hadoop.FileContext.getFileContext(
            self.system.getUri(), self.system.getConf()
        )
        context.rename(
            self._in_hadoop(), target._in_hadoop(), self.hadoop.Options.Rename.values()
        )

    def _in_hadoop(self) -> Any:
        return self.hadoop.Path(str(self))


def _entry_from_file_info(info: fs.FileInfo) -> Entry:
    return Entry(info.base_name, not info.is_file, info.size or 0, info.mtime_ns or 0)


@lru_cache(maxsize=16)
def _get_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    if scheme == "file":
        return fs.LocalFileSystem(), ""
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, root.rstrip("/")
