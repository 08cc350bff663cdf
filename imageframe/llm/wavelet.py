"""A file format that stores token ids as a compressed wavelet matrix (Claude and Navarro 2012).

Each file is a zip archive of little-endian 64-bit tables and bit pages:

- ``doc_ids`` and ``doc_offsets``: the document ids and their token start offsets, followed by the
  final end offset;
- ``alphabet``: the distinct token ids, most frequent first. A token's *code* is its index in this
  table, which keeps the high bit planes sparse and compressible;
- ``planes/<plane>/<page>``: one bit of every code, most significant first. Each plane is ordered
  by a stable partition of the previous plane, with zeros before ones;
- ``ones``: per plane, the cumulative count of set bits before each page, followed by the total.

Access, rank and select decompress only the pages they need.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

from imageframe.llm.ragged import Ragged, lengths_to_offsets
from imageframe.llm.subwords import ID_TYPE

PAGE_BITS = 1 << 18

_TABLE_TYPE = np.dtype("<i8")


def encode_wavelet_file(doc_ids: np.ndarray, tokens: Ragged) -> bytes:
    """Encode documents as a wavelet file. The input must contain at least one token."""
    counts = np.bincount(tokens.values)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
    token_to_code[alphabet] = np.arange(len(alphabet))
    codes = token_to_code[tokens.values]
    n_planes = max(1, (len(alphabet) - 1).bit_length())
    buffer, ones = io.BytesIO(), []
    with zipfile.ZipFile(buffer, "w") as archive:

        def write_entry(name: str, values: np.ndarray) -> None:
            archive.writestr(
                zipfile.ZipInfo(name), values.tobytes(), zipfile.ZIP_DEFLATED, 1
            )

        for plane in range(n_planes):
            bits = (codes & (1 << (n_planes - 1 - plane))) != 0
            pages = np.split(bits, range(PAGE_BITS, len(bits), PAGE_BITS))
            for page_idx, page in enumerate(pages):
                write_entry(f"planes/{plane}/{page_idx}", np.packbits(page))
            ones.append(lengths_to_offsets([np.count_nonzero(page) for page in pages]))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        tables = {
            "doc_ids": doc_ids,
            "doc_offsets": tokens.offsets,
            "alphabet": alphabet,
            "ones": ones,
        }
        for name, table in tables.items():
            write_entry(name, np.asarray(table, _TABLE_TYPE))
    return buffer.getvalue()


class WaveletFile:
    """A reader for querying an open wavelet file. Token positions are zero-based."""

    def __init__(self, source: BinaryIO) -> None:
        self._archive = zipfile.ZipFile(source)
        self.doc_ids, self.doc_offsets, self._alphabet, ones = (
            np.frombuffer(self._archive.read(name), _TABLE_TYPE)
            for name in ("doc_ids", "doc_offsets", "alphabet", "ones")
        )
        self.n_tokens = int(self.doc_offsets[-1])
        self._page_starts = np.append(
            np.arange(0, self.n_tokens, PAGE_BITS), self.n_tokens
        )
        self._ones = ones.reshape(-1, len(self._page_starts))
        self._n_zeros = self.n_tokens - self._ones[:, -1]
        self._planes = range(len(self._ones))

    def _page(self, plane: int, page: int) -> np.ndarray:
        packed = np.frombuffer(self._archive.read(f"planes/{plane}/{page}"), np.uint8)
        n_bits = self._page_starts[page + 1] - self._page_starts[page]
        return np.unpackbits(packed, count=n_bits).view(bool)

    def _visit(
        self, plane: int, pages: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for page in np.unique(pages):
            yield page, self._page(plane, page), pages == page

    def _ones_before(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position in a plane (bit vector rank)."""
        ranks = np.empty_like(positions)
        pages = np.minimum(positions, self.n_tokens - 1) // PAGE_BITS
        for page, bits, in_page in self._visit(plane, pages):
            local_ranks = lengths_to_offsets(bits)[
                positions[in_page] - self._page_starts[page]
            ]
            ranks[in_page] = self._ones[plane, page] + local_ranks
        return ranks

    def _positions_of(self, plane: int, bit: int, ordinals: np.ndarray) -> np.ndarray:
        """Locate the given occurrences of ``bit`` in a plane (bit vector select)."""
        page_ranks = self._ones[plane] if bit else self._page_starts - self._ones[plane]
        positions = np.empty_like(ordinals)
        for page, bits, in_page in self._visit(
            plane, np.searchsorted(page_ranks, ordinals, "right") - 1
        ):
            local_positions = np.flatnonzero(bits == bit)[
                ordinals[in_page] - page_ranks[page]
            ]
            positions[in_page] = self._page_starts[page] + local_positions
        return positions

    def _bits_of(self, token: int) -> list[int]:
        code = int(np.argmax(self._alphabet == token))
        return [code >> shift & 1 for shift in reversed(self._planes)]

    def _descend(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Map positions through all planes to the order in which equal tokens are contiguous."""
        for plane, bit in enumerate(self._bits_of(token)):
            ones = self._ones_before(plane, positions)
            positions = self._n_zeros[plane] + ones if bit else positions - ones
        return positions

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros_like(positions)
        for plane in self._planes:
            ranks, next_ranks = self._ones_before(
                plane, np.stack([positions, positions + 1])
            )
            codes = 2 * codes + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks, self._n_zeros[plane] + ranks, positions - ranks
            )
        return self._alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        if token not in self._alphabet:
            return np.zeros_like(positions)
        final_positions = self._descend(token, np.append(0, positions))
        return final_positions[1:] - final_positions[0]

    def count(self, token: int) -> int:
        """Count the occurrences of ``token`` in the file."""
        return int(self.rank(token, np.array([self.n_tokens]))[0])

    def select(self, token: int, ordinals: np.ndarray) -> np.ndarray:
        """Return the positions of the given zero-based occurrences of ``token``."""
        positions = self._descend(token, np.zeros(1, np.int64)) + ordinals
        for plane, bit in reversed(list(enumerate(self._bits_of(token)))):
            positions = self._positions_of(
                plane, bit, positions - bit * self._n_zeros[plane]
            )
        return positions

    def decode(self) -> Ragged:
        """Decode all documents to token ids by inverting each plane's permutation, last first."""
        codes = np.zeros(self.n_tokens, np.min_scalar_type(len(self._alphabet)))
        for shift, plane in enumerate(reversed(self._planes)):
            zeros, ones = np.split(codes, [self._n_zeros[plane]])
            ones |= 1 << shift
            zeros = Ragged(zeros, self._page_starts - self._ones[plane])
            ones = Ragged(ones, self._ones[plane])
            pages = Ragged(np.empty_like(codes), self._page_starts)
            for page in range(len(pages)):
                bits = self._page(plane, page)
                pages[page][np.flatnonzero(~bits)] = zeros[page]
                pages[page][np.flatnonzero(bits)] = ones[page]
            codes = pages.values
        return Ragged(self._alphabet.astype(ID_TYPE)[codes], self.doc_offsets)
