"""File I/O for reading and writing WARC records (ISO 28500) inside tasks.

Files are accessed through ``pyarrow.fs``, so a path may be local, ``hdfs://``, ``s3://`` or ``gs://``.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs

RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 2**24
BUFFER_BYTES = 2**20


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), posixpath.abspath(re.sub("^file:(//)?", "", path))
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def open_file(path: str) -> BinaryIO:
    """Open a file for random-access reads."""
    file_system, resolved_path = _resolve_filesystem(path)
    return file_system.open_input_file(resolved_path)


@contextmanager
def new_file(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it on success, so that failed or duplicate task attempts are safe."""
    file_system, resolved_path = _resolve_filesystem(path)
    folder = posixpath.dirname(resolved_path)
    temp_path = f"{folder}/.attempt-{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, resolved_path)


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Read the next record's header and return its raw bytes and its fields keyed by lowercase name, or None at EOF."""
    while (line := stream.readline(MAX_HEADER_BYTES)) and not line.strip():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {line[:40]!r}")
    header = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        line = stream.readline(MAX_HEADER_BYTES)
        header += line
        if not line or len(header) > MAX_HEADER_BYTES:
            raise ValueError("a WARC header does not end")
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return bytes(header), {
        name.lower(): value.strip(" \t\r") for name, colon, value in pairs if colon
    }


def read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """Yield the content block after a header in bounded chunks. Only ``Content-Length`` determines where it ends."""
    if not fields.get("content-length", "").isdecimal():
        raise ValueError(
            f"WARC record {fields.get('warc-record-id')} has no valid Content-Length"
        )
    remaining = int(fields["content-length"])
    while remaining:
        if not (chunk := stream.read(min(remaining, BUFFER_BYTES))):
            raise ValueError(f"WARC record {fields.get('warc-record-id')} is cut off")
        remaining -= len(chunk)
        yield chunk
