"""Arrays as compressed bytes, for rows that carry many values through a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard


def pack(raw: np.ndarray) -> bytes:
    """Compress an array for the shuffle."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(raw).tobytes())


def unpack(column: pa.Array, kind=np.uint8) -> list[np.ndarray]:
    """The arrays of a column."""
    tool = zstandard.ZstdDecompressor()
    return [np.frombuffer(tool.decompress(x), kind) for x in column.to_pylist()]
