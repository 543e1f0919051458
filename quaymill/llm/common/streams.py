"""Binary files that tasks read and write themselves, on any file system that PyArrow reaches."""

from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """The file system of a fully qualified path, and the path within it."""
    return FileSystem.from_uri(quote(path, safe="/:@"))


def open_file(path: str) -> pa.NativeFile:
    """An existing file, for reading at any offset."""
    system, location = resolve_filesystem(path)
    return system.open_input_file(location)


def create_file(path: str) -> pa.NativeFile:
    """A new file, in a folder that is made if need be."""
    system, location = resolve_filesystem(path)
    system.create_dir(location.rpartition("/")[0])
    return system.open_output_stream(location, compression=None, buffer_size=2**20)
