"""NumPy and Arrow helpers for vectorised operations on many short ranges of one large array."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view


@dataclass(frozen=True)
class ByteStringArray:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> ByteStringArray:
        """Create a view of an Arrow string or binary column. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def gather(
        cls, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> ByteStringArray:
        """Copy the given short ranges of ``data`` into a new array."""
        max_size = sizes.max(initial=1)
        rows = sliding_window_view(np.pad(data, (0, max_size)), max_size)[starts]
        return cls(rows[np.arange(max_size) < sizes[:, None]], sizes_to_offsets(sizes))

    def to_arrow(self) -> pa.Array:
        """Convert the strings to an Arrow binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the string that contains each given position in ``data``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def split(self, separators: bytes) -> tuple[ByteStringArray, np.ndarray]:
        """Split on any separator byte and return the non-empty tokens and the token count per string."""
        lookup_table = bytes(byte not in separators for byte in range(256))
        in_token = np.frombuffer(self.data.tobytes().translate(lookup_table), bool)
        prev_in_token = np.append(False, in_token)
        prev_in_token[self.offsets] = False
        is_start = in_token & ~prev_in_token[:-1]
        token_bytes = self.data[in_token]
        counts = np.diff(np.searchsorted(np.flatnonzero(is_start), self.offsets))
        return (
            ByteStringArray(
                token_bytes,
                np.append(np.flatnonzero(is_start[in_token]), len(token_bytes)),
            ),
            counts,
        )

    def batches(self, max_bytes: int) -> Iterator[tuple[int, ByteStringArray]]:
        """Yield (start index, batch) with at most ``max_bytes`` per batch. An oversized string gets its own batch."""
        start, count = 0, len(self.offsets) - 1
        while start < count:
            end = max(
                start + 1,
                int(
                    np.searchsorted(
                        self.offsets, self.offsets[start] + max_bytes, "right"
                    )
                )
                - 1,
            )
            offsets = self.offsets[start : end + 1]
            yield start, ByteStringArray(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments of the given sizes, followed by the total size."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal run of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's leftmost insertion index in an ascending array, and whether it was found."""
    indices = np.searchsorted(sorted_values, targets)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == targets[found]
    return indices, found
