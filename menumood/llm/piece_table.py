"""A piece table that represents a batch of texts as slices of immutable buffers.

Splitting and reordering only update the piece descriptors. Bytes are read when a text is
materialized or hashed, and hashing is zero-copy.
"""

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from menumood.llm.arrays import sizes_to_offsets

BUFFER, START, END = range(3)


class PieceTable(NamedTuple):
    """``pieces[text, k]`` holds the ``BUFFER``, ``START`` and ``END`` of a text's k-th piece."""

    buffers: tuple[memoryview, ...]
    pieces: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "PieceTable":
        """Build a table from non-null texts, one piece each, backed by the Arrow data buffer."""
        column = texts.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data_view = memoryview(data or b"")[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        pieces = np.column_stack(
            [np.zeros(len(column), np.int64), bounds[:-1], bounds[1:]]
        )
        return cls((data_view.toreadonly(),), pieces[:, None])

    def cut(self, offsets: np.ndarray) -> "PieceTable":
        """Split each text's last piece at ascending byte ``offsets`` relative to its start."""
        split_pieces = np.repeat(self.pieces[:, -1:], offsets.shape[1] + 1, axis=1)
        split_pieces[:, :-1, END] = split_pieces[:, 1:, START] = (
            self.pieces[:, -1:, START] + offsets
        )
        return self._replace(
            pieces=np.concatenate([self.pieces[:, :-1], split_pieces], axis=1)
        )

    def extended(self, suffixes: Sequence[str], where: np.ndarray) -> "PieceTable":
        """Append one piece per suffix to each text, backed by a single new buffer.

        The new pieces are empty for texts whose ``where`` mask is false.
        """
        encoded = [suffix.encode() for suffix in suffixes]
        bounds = np.outer(where, sizes_to_offsets([len(suffix) for suffix in encoded]))
        buffer_indices = np.full_like(bounds[:, 1:], len(self.buffers))
        new_pieces = np.stack([buffer_indices, bounds[:, :-1], bounds[:, 1:]], axis=2)
        buffers = (*self.buffers, memoryview(b"".join(encoded)))
        return PieceTable(buffers, np.concatenate([self.pieces, new_pieces], axis=1))

    def arranged(self, piece_indices: np.ndarray) -> "PieceTable":
        """Select and reorder each text's pieces according to its row of ``piece_indices``."""
        return self._replace(
            pieces=np.take_along_axis(self.pieces, piece_indices[:, :, None], axis=1)
        )

    def texts(self) -> pa.Array:
        """Materialize the texts as an Arrow string array."""
        return pa.array(map(b"".join, self._views()), pa.binary()).cast(pa.string())

    def digests(self) -> pa.Array:
        """Return the SHA-256 hex digest of each text, computed incrementally over its pieces."""
        hex_digests = []
        for views in self._views():
            hasher = hashlib.sha256()
            for view in views:
                hasher.update(view)
            hex_digests.append(hasher.hexdigest())
        return pa.array(hex_digests, pa.string())

    def _views(self) -> Iterator[list[memoryview]]:
        for pieces in self.pieces.tolist():
            yield [
                self.buffers[buffer_index][start:end]
                for buffer_index, start, end in pieces
            ]


def byte_offsets(table: PieceTable, code_point_offsets: np.ndarray) -> np.ndarray:
    """Convert each text's code point offsets to byte offsets. ``table`` must be unsplit."""
    data = np.frombuffer(table.buffers[0], np.uint8)
    starts = table.pieces[:, :, START]
    # UTF-8 continuation bytes start with the bits 10; every other byte starts a code point.
    code_point_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return (
        code_point_starts[
            np.searchsorted(code_point_starts, starts) + code_point_offsets
        ]
        - starts
    )
