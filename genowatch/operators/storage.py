"""File access for executor-side steps on local, HDFS and object-store paths.

Plain paths and ``file:`` URIs use the local file system (on a cluster, a
mount every executor shares); ``hdfs://``, ``s3://``, ``gs://`` and other URIs
go through ``pyarrow.fs``. Writers put data under a name unique to the task
attempt and then move it into place, so a retried or speculative attempt
never leaves a partial file under the final name.
"""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import fs as pafs


def resolve(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system holding ``path`` and the path within it."""
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    if path.startswith("file:"):
        path = path[len("file:"):]
    return pafs.LocalFileSystem(), path


def join(root: str, *parts: str) -> str:
    """``root`` and ``parts`` joined with '/' (URIs keep their scheme)."""
    return posixpath.join(root, *parts)


def make_dirs(path: str) -> None:
    fs, p = resolve(path)
    fs.create_dir(p, recursive=True)


def exists(path: str) -> bool:
    fs, p = resolve(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def file_names(folder: str) -> list[str]:
    """Names of the files directly in ``folder``; none if it does not exist."""
    fs, p = resolve(folder)
    found = fs.get_file_info(pafs.FileSelector(p, allow_not_found=True))
    return [f.base_name for f in found if f.type == pafs.FileType.File]


def open_read(path: str):
    """A seekable binary input stream."""
    fs, p = resolve(path)
    return fs.open_input_file(p)


class AtomicWriter:
    """Write a file under an attempt-unique name and move it to ``target`` on ``commit``.

    Used as a context manager, the temporary file is removed when the block
    raises, so a failed attempt leaves nothing behind.
    """

    def __init__(self, target: str):
        self.target = target
        self._fs, self._target = resolve(target)
        folder, name = posixpath.split(self._target)
        self._fs.create_dir(folder, recursive=True)
        self._tmp = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}.part")
        self._stream = self._fs.open_output_stream(self._tmp)
        self.bytes_written = 0

    def write(self, data: bytes | str) -> None:
        block = data.encode("utf-8") if isinstance(data, str) else data
        self._stream.write(block)
        self.bytes_written += len(block)

    def commit(self) -> None:
        self._stream.close()
        self._fs.move(self._tmp, self._target)

    def abort(self) -> None:
        if not self._stream.closed:
            self._stream.close()
        if self._fs.get_file_info(self._tmp).type != pafs.FileType.NotFound:
            self._fs.delete_file(self._tmp)

    def __enter__(self) -> AtomicWriter:
        return self

    def __exit__(self, exc_type, exc, tb) -> None:
        if exc_type is None:
            if not self._stream.closed:
                self.commit()
        else:
            self.abort()
