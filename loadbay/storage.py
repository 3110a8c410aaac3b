"""File and directory operations on any filesystem supported by both Spark and Arrow."""

from __future__ import annotations

import logging
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass

from pyarrow import fs

_URI_SCHEME_PATTERN = re.compile(r"([a-z][a-z0-9]*):(/.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3"}
_OBJECT_STORES = ("s3", "gcs")


@dataclass(frozen=True)
class Location:
    """A file or directory, addressed by ``uri`` in Spark and by ``path`` in ``filesystem``."""

    uri: str
    filesystem: fs.FileSystem
    path: str

    @classmethod
    def of(cls, location: Location | str | os.PathLike) -> Location:
        """Resolve a URI. A plain path is assumed to be mounted on every node."""
        if isinstance(location, Location):
            return location
        uri_or_path = os.fspath(location).rstrip("/")
        match = _URI_SCHEME_PATTERN.fullmatch(uri_or_path)
        if match and match[1] != "file":
            scheme = _ARROW_SCHEMES.get(match[1], match[1])
            return cls(uri_or_path, *fs.FileSystem.from_uri(f"{scheme}:{match[2]}"))
        path = "/" + match[2].lstrip("/") if match else os.path.abspath(uri_or_path)
        return cls(f"file://{path}", fs.LocalFileSystem(), path)

    def __truediv__(self, name: str) -> Location:
        """Return a child location. Names come from input data, so path traversal is rejected."""
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} leads out of {self.uri}")
        return Location(f"{self.uri}/{name}", self.filesystem, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(
            self.uri.rpartition("/")[0], self.filesystem, self.path.rpartition("/")[0]
        )

    @property
    def is_mounted(self) -> bool:
        return self.filesystem.type_name == "local"

    @property
    def top(self) -> Location:
        """The bucket, or the root of the filesystem."""
        return self.parent.top if "/" in self.path else self

    def volume(self) -> object:
        """Return a volume ID. Files can be renamed between locations with the same ID."""
        if not self.is_mounted:
            return self.filesystem.type_name, self.top.uri
        if self.path and not self.exists():
            return self.parent.volume()
        return os.stat(self.path or "/").st_dev

    def info(self) -> fs.FileInfo:
        return self.filesystem.get_file_info(self.path)

    def exists(self) -> bool:
        return self.info().type != fs.FileType.NotFound

    def entries(self, recursive: bool = False) -> list[fs.FileInfo]:
        """List the directory's entries, or return an empty list if it does not exist."""
        selector = fs.FileSelector(self.path, allow_not_found=True, recursive=recursive)
        return self.filesystem.get_file_info(selector)

    def names(self) -> Iterator[tuple[str, fs.FileInfo | None]]:
        """Yield (name, file info) for each entry. Subdirectory names end in a slash, and file
        info is included only where the store already returns it with the listing.

        Mounted directories are listed lazily. Otherwise, Arrow fetches all pages at once.
        """
        if not self.is_mounted:
            for entry in self.entries():
                yield (
                    (entry.base_name, entry)
                    if entry.is_file
                    else (f"{entry.base_name}/", None)
                )
            return
        with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
            self.path
        ) as entries:
            yield from ((entry.name + "/" * entry.is_dir(), None) for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files in the directory, recursively."""
        if (file_info := self.info()).is_file:
            return file_info.size
        return sum(
            entry.size for entry in self.entries(recursive=True) if entry.is_file
        )

    def open(self):
        """Open the file for random-access reading."""
        return self.filesystem.open_input_file(self.path)

    def create(self, buffer_size: int | None = None):
        """Open the file for writing, without inferring compression from its extension."""
        self.parent.make_folder()
        return self.filesystem.open_output_stream(self.path, None, buffer_size)

    def make_folder(self) -> None:
        if self.filesystem.type_name not in _OBJECT_STORES:
            self.filesystem.create_dir(self.path)

    def read_text(self) -> str:
        with self.open() as source:
            return source.read().decode()

    def write_text(self, text: str) -> None:
        """Atomically write or replace a small file."""
        temp_file = self.parent / f".{uuid.uuid4().hex}.draft"
        with temp_file.create() as out:
            out.write(text.encode())
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename a file or directory. Object stores lack directories, so files move one by one."""
        if self.filesystem.type_name in _OBJECT_STORES and not self.info().is_file:
            for entry in self.entries(recursive=True):
                if entry.is_file:
                    self.filesystem.move(
                        entry.path, target.path + entry.path[len(self.path) :]
                    )
            return
        target.parent.make_folder()
        self.filesystem.move(self.path, target.path)


class WorkFolders:
    """Uniquely named work directories created by this run. The library deletes nothing else."""

    def __init__(self) -> None:
        self._folders: dict[str, Location] = {}

    def new(self, parent: Location, prefix: str = "") -> Location:
        """Reserve a unique name under ``parent``. The directory is created on first write."""
        folder = parent / f"{prefix}{uuid.uuid4().hex}"
        self._folders[folder.uri] = folder
        return folder

    def keep(self, folder: Location) -> None:
        self._folders.pop(folder.uri, None)

    def remove(self) -> None:
        """Delete the tracked directories.

        Leftovers are harmless, so I/O errors are only logged to avoid masking the job's outcome.
        """
        while self._folders:
            _, folder = self._folders.popitem()
            try:
                if folder.exists():
                    folder.filesystem.delete_dir(folder.path)
            except OSError as error:
                logging.getLogger(__name__).warning(
                    "could not remove %s: %s", folder.uri, error
                )

    def __enter__(self) -> WorkFolders:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()
