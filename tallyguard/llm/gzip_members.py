"""Read and write multi-member gzip files on shared storage from executors."""

import hashlib
import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from typing import TypeVar
from uuid import uuid4

from pyarrow.fs import FileSystem, LocalFileSystem

Tag = TypeVar("Tag")

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 1


def write_members(
    directory: str,
    suffix: str,
    members: Iterable[tuple[Tag, bytes]],
    target_file_bytes: int,
    lead: bytes = b"",
) -> Iterator[tuple[Tag, str, int, int]]:
    """Write gzip members to files of about ``target_file_bytes``, each with ``lead`` as its header.

    Yields each member's tag, file name, offset and length once its file is complete. Files are
    committed atomically and named by content hash, so task retries are idempotent.
    """
    fs, path = _resolve_filesystem(directory)
    members = iter(members)
    for first in members:
        fs.create_dir(path)
        temp_path, digest, locations = (
            f"{path}/_{uuid4().hex}.open",
            hashlib.sha256(),
            [],
        )
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            offset = (
                file.write(zlib.compress(lead, _COMPRESSION_LEVEL, _GZIP_WBITS))
                if lead
                else 0
            )
            for tag, content in chain([first], members):
                member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
                digest.update(member)
                locations.append((tag, offset, len(member)))
                offset += file.write(member)
                if offset >= target_file_bytes:
                    break
        name = digest.hexdigest()[:32] + suffix
        fs.move(temp_path, f"{path}/{name}")
        yield from ((tag, name, offset, length) for tag, offset, length in locations)


def read_members(
    directory: str, locations: Iterable[tuple]
) -> Iterator[tuple[tuple, bytes]]:
    """Yield each location with the decompressed member stored there.

    A location is a tuple starting with file name, offset and length; only that byte range is read.
    Consecutive locations in the same file share a file handle, and consecutive locations with the
    same byte range share a single read.
    """
    fs, path = _resolve_filesystem(directory)
    for name, file_locations in groupby(locations, lambda location: location[0]):
        with fs.open_input_file(f"{path}/{name}") as file:
            for (offset, length), member_locations in groupby(
                file_locations, lambda location: location[1:3]
            ):
                content = zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)
                yield from ((location, content) for location in member_locations)


def _resolve_filesystem(directory: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and path."""
    if directory.startswith("file:") or "://" not in directory:
        return LocalFileSystem(), os.path.abspath(directory.removeprefix("file:"))
    return FileSystem.from_uri(directory.replace("s3a://", "s3://", 1))
