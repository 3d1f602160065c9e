"""Stream VByte (Lemire, Kurz and Rupp, 2018): encode 32-bit integers in one to four bytes each.

Lengths and data are stored in separate streams. Each *control* byte packs the lengths of four
integers as two-bit codes (length minus one), starting at the least significant bits. The *data*
stream holds each integer's little-endian bytes with the high-order zero bytes dropped. The last
group of four is zero-padded.
"""

from __future__ import annotations

import numpy as np

# Lookup tables by control byte: the lengths of its four integers, and which of their 16 bytes
# are stored in the data stream.
_LENGTH_TABLE = ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3) + 1
_BYTE_MASK_TABLE = (np.arange(4) < _LENGTH_TABLE[:, :, None]).reshape(256, 16)


def _data_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASK_TABLE.take(control, axis=0))


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit integers and return the control bytes and data bytes."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    codes = sum((padded >> bits > 0).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return (
        control.tobytes(),
        padded.view(np.uint8).take(_data_byte_indices(control)).tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers from the output of :func:`encode`."""
    byte_indices = _data_byte_indices(np.frombuffer(control, np.uint8))
    if len(control) != -(-count // 4) or len(byte_indices) != len(data):
        raise ValueError(
            "The control bytes, the data and the count do not fit together."
        )
    values = np.zeros(4 * len(control), "<u4")
    values.view(np.uint8)[byte_indices] = np.frombuffer(data, np.uint8)
    return values[:count]
