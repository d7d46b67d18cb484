"""Intermediate files in the shared folder of the session."""

from __future__ import annotations

from pyarrow.fs import FileSystem


def write_file(folder: str, name: str, data: bytes) -> None:
    """Write one file of a task's own to a shared folder (a path or URI)."""
    files, base = FileSystem.from_uri(folder)
    files.create_dir(base)
    with files.open_output_stream(f"{base}/{name}", compression=None) as out:
        out.write(data)


def read_file(folder: str, name: str) -> bytes:
    files, base = FileSystem.from_uri(folder)
    with files.open_input_stream(f"{base}/{name}", compression=None) as file:
        return file.read()
