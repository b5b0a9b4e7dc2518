"""Compact codes of ascending 64-bit values."""

from __future__ import annotations

import numpy as np


def encode_monotone(values: np.ndarray) -> bytes:
    """Elias-Fano code of ascending 64-bit values, with whole low bytes.

    High parts are a bit vector with a one for each value after as many zeros as the high
    part says; low parts follow as they are.
    """
    n = len(values)
    if not n:
        return b""
    gap = max(int(values[-1]) // n, 1).bit_length()
    low_bytes = min(7, max(1, (gap + 4) // 8))
    high = (values >> np.uint64(8 * low_bytes)).astype(np.int64)
    bits = np.zeros(int(high[-1]) + n, dtype=np.uint8)
    bits[high + np.arange(n)] = 1
    low = values.astype("<u8").view(np.uint8).reshape(n, 8)[:, :low_bytes]
    return np.array([n, low_bytes], dtype="<u4").tobytes() + low.tobytes() + np.packbits(bits).tobytes()


def decode_monotone(code: bytes) -> np.ndarray:
    """The values of :func:`encode_monotone`."""
    if not code:
        return np.zeros(0, dtype=np.uint64)
    n, low_bytes = np.frombuffer(code, dtype="<u4", count=2).tolist()
    low = np.zeros((n, 8), dtype=np.uint8)
    low[:, :low_bytes] = np.frombuffer(code, np.uint8, n * low_bytes, 8).reshape(n, low_bytes)
    bits = np.unpackbits(np.frombuffer(code, np.uint8, offset=8 + n * low_bytes))
    high = np.flatnonzero(bits)[:n] - np.arange(n)
    return low.view("<u8").ravel() | high.astype(np.uint64) << np.uint64(8 * low_bytes)
