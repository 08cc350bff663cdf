"""Strict reading and deterministic writing of tar members, built on ``tarfile``."""

from __future__ import annotations

import hashlib
import io
import lzma
import tarfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import IO

from imageframe.storage import files

END_OF_ARCHIVE = bytes(2 * tarfile.BLOCKSIZE)
# Exceptions that tarfile and the decompressors raise for corrupt or truncated archives.
CORRUPT_ARCHIVE_ERRORS = (
    tarfile.TarError,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    IndexError,
    OSError,
    OverflowError,
    RecursionError,
    ValueError,
)
# A Spark row must be smaller than 2 GiB.
CELL_BYTES = 2000 << 20

_EXTENDED_HEADERS = (
    tarfile.GNUTYPE_LONGNAME,
    tarfile.GNUTYPE_LONGLINK,
    tarfile.XHDTYPE,
    tarfile.XGLTYPE,
    tarfile.SOLARIS_XHDTYPE,
)
# tarfile allocates whatever size an extended header declares, so validate larger sizes first.
_TRUSTED_HEADER_BYTES = 16 << 20


class MemberTooLargeError(RuntimeError):
    """Raised when reading a member of a valid archive that is too large for a Spark cell."""


class _StorageReader(io.RawIOBase):
    """A file reader that keeps storage failures distinct from :data:`CORRUPT_ARCHIVE_ERRORS`.

    A lost connection must fail the task so Spark retries it, rather than mark the archive corrupt.
    """

    def __init__(self, location: str) -> None:
        self.location, self.file = location, None
        self.file = self._attempt(files.open_file, location)

    def _attempt(self, action, *args):
        try:
            return action(*args)
        except OSError as error:
            raise RuntimeError(f"Could not read {self.location}") from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        return self._attempt(self.file.readinto, buffer)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_SET:
            offset = min(offset, self.file.size())
        return self._attempt(self.file.seek, offset, whence)

    def close(self) -> None:
        if self.file is not None:
            self.file.close()
        super().close()


class _StrictHeader(tarfile.TarInfo):
    """A ``TarInfo`` that raises on corrupt or missing headers, where tarfile silently stops."""

    @classmethod
    def frombuf(cls, buf: bytes, encoding: str, errors: str) -> tarfile.TarInfo:
        header = super().frombuf(buf, encoding, errors)
        if header.size < 0:
            raise tarfile.ReadError("negative size in header")
        return header

    def _proc_member(self, archive: tarfile.TarFile) -> tarfile.TarInfo:
        if self.type in _EXTENDED_HEADERS and self.size > _TRUSTED_HEADER_BYTES:
            start = archive.fileobj.tell()
            archive.fileobj.seek(start + self.size - 1)
            if not archive.fileobj.read(1):
                raise tarfile.ReadError("header runs past the end of the archive")
            archive.fileobj.seek(start)
        return super()._proc_member(archive)

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except tarfile.EOFHeaderError:
            raise
        except tarfile.HeaderError as error:
            raise tarfile.ReadError(str(error)) from None


@contextmanager
def _open(source: bytes | str, mode: str, offset: int = 0) -> Iterator[tarfile.TarFile]:
    is_path = isinstance(source, str)
    stream = (
        io.BufferedReader(_StorageReader(source), 1 << 20)
        if is_path
        else io.BytesIO(source)
    )
    with stream:
        stream.seek(offset)
        encoding_options = {"encoding": "utf-8", "errors": "backslashreplace"}
        yield tarfile.open(
            fileobj=stream, mode=mode, tarinfo=_StrictHeader, **encoding_options
        )


def _regular_files(archive: tarfile.TarFile) -> Iterator[tarfile.TarInfo]:
    while member := archive.next():
        archive.members.clear()
        if member.size < 0:
            raise tarfile.ReadError("negative member size")
        if member.isreg():
            yield member


def _open_members(
    source: bytes | str, offset: int
) -> Iterator[tuple[tarfile.TarInfo, IO[bytes]]]:
    with _open(source, "r:" if offset else "r:*", offset) as archive:
        for member in _regular_files(archive):
            yield member, archive.extractfile(member)
        while archive.fileobj.read(1 << 16):
            pass


def read_members(source: bytes | str, offset: int = 0) -> Iterator[tuple[str, bytes]]:
    """Yield the name and content of each regular file in an archive, given as bytes or a path.

    Compression is detected from the content, and non-UTF-8 bytes in names are backslash-escaped.
    Raises one of :data:`CORRUPT_ARCHIVE_ERRORS`, possibly after yielding some members, if the
    archive cannot be read up to its end-of-archive marker or fails checksum validation.
    """
    members = _open_members(source, offset)
    for member, content in members:
        if member.size > CELL_BYTES:
            # Read to the end so that a forged size is reported as corruption, not a large member.
            for _ in members:
                pass
            raise MemberTooLargeError(
                f"{member.name} has {member.size} bytes, too many for a cell"
            )
        yield member.name, content.read()


def digest_members(
    source: bytes | str, offset: int = 0
) -> Iterator[tuple[str, int, str]]:
    """Yield each file's name, size and SHA-256, without the size limit of :func:`read_members`."""
    for member, content in _open_members(source, offset):
        checksum = hashlib.sha256()
        while chunk := content.read(1 << 16):
            checksum.update(chunk)
        yield member.name, member.size, checksum.hexdigest()


def compute_splits(location: str, run_bytes: int) -> list[tuple[int, int, int]]:
    """Split an uncompressed archive at member boundaries, reading only the headers.

    Each split is a tuple of (byte offset, first member index, member count). Raises one of
    :data:`CORRUPT_ARCHIVE_ERRORS` if the archive is compressed or corrupt.
    """
    splits: list[list[int]] = []
    with _open(location, "r:") as archive:
        for index, member in enumerate(_regular_files(archive)):
            if not splits or member.offset - splits[-1][0] >= run_bytes:
                splits.append([member.offset, index, 0])
            splits[-1][2] += 1
    return [tuple(split) for split in splits]


def encode_member(name: str, content: bytes) -> bytes:
    """Encode a member in PAX format, omitting owner and timestamp for reproducible archives."""
    member = tarfile.TarInfo(name)
    member.size = len(content)
    header = member.tobuf(tarfile.PAX_FORMAT, "utf-8")
    return header + content + bytes(-len(content) % tarfile.BLOCKSIZE)
