"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): integers of one to four bytes, with lengths stored separately.

Each control byte stores the byte length minus one of four integers, two bits each, least significant first. The
data bytes hold the integers in little-endian order. Each row is zero-padded to a multiple of four integers, so
rows can be decoded individually or concatenated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from riskframe.llm.batches import (
    to_binary_array,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
)

GROUP_SIZE = 4

# Lookup tables of the group layout for each of the 256 control byte values.
_SHIFTS = 2 * np.arange(GROUP_SIZE, dtype=np.uint8)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_GROUP_BYTES = _LENGTHS.sum(axis=1)
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_MASKS = (256**_LENGTHS - 1).astype("<u4")
_BYTES_IN_USE = _MASKS.view(np.uint8) > 0


def encode(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each row of ``values`` as control bytes and data bytes."""
    padding = -np.diff(offsets) % GROUP_SIZE
    grouped = np.insert(
        values.astype("<u4"), np.repeat(offsets[1:], padding), 0
    ).reshape(-1, GROUP_SIZE)
    length_codes = sum((grouped >= 256**length).view(np.uint8) for length in (1, 2, 3))
    control = sum(length_codes[:, i] << shift for i, shift in enumerate(_SHIFTS))
    data = (
        grouped.view(np.uint8)
        .ravel()
        .compress(_BYTES_IN_USE.take(control, axis=0).ravel())
    )
    group_offsets = (offsets + lengths_to_offsets(padding)) // GROUP_SIZE
    return to_binary_array(control, group_offsets), to_binary_array(
        data, lengths_to_offsets(_GROUP_BYTES[control])[group_offsets]
    )


def decode(
    control_rows: pa.Array, data_rows: pa.Array, counts: np.ndarray
) -> np.ndarray:
    """Decode all rows into one flat integer array. Offset and mask lookup tables keep the decoding branchless."""
    control = flatten_binary(control_rows)[0]
    data = flatten_binary(data_rows)[0]
    group_starts = lengths_to_offsets(_GROUP_BYTES[control])
    padding = -counts % GROUP_SIZE
    if group_starts[-1] != len(data) or (counts + padding).sum() != GROUP_SIZE * len(
        control
    ):
        raise ValueError(
            "The control bytes, data bytes and counts do not belong together."
        )
    uint32_view = np.ndarray(len(data), "<u4", np.pad(data, (0, 3)), strides=(1,))
    values = uint32_view[
        group_starts[:-1, None] + _STARTS.take(control, axis=0)
    ] & _MASKS.take(control, axis=0)
    return np.delete(
        values.ravel(),
        concat_ranges(lengths_to_offsets(counts + padding)[:-1] + counts, padding),
    )
