"""Words of whole texts as 64-bit codes, computed for many texts at once.

Used inside Arrow batches: the texts of a batch are laid end to end and all
words are hashed by array operations, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space, the only separator of words.
SPACE_BYTES = b" \t\n\r\x0b\x0c"
#: Texts are hashed in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 2_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACE_BYTES, np.uint8))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _slice_codes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and code of every word in ``data``."""
    space = _IS_SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True]))))
    starts, lengths = edge[::2], np.diff(edge)[::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), _ODD))
    codes = np.add.reduceat(_BYTE_CODES[data[~space]] * powers[place], first)
    return starts, mix(codes)


def word_codes(texts: list[bytes | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words of ``texts`` in order, and where each text's words begin.

    The second array has one entry more than there are texts.  ``lower``
    folds A-Z only.  A null text has no words.
    """
    texts = [t or b"" for t in texts]
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    starts, codes, at = [], [], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while not _IS_SPACE[data[end - 1]]:
            ahead = np.flatnonzero(_IS_SPACE[data[end:end + SLICE_BYTES]])
            end += int(ahead[0]) + 1 if len(ahead) else len(data[end:end + SLICE_BYTES])
        part = data[at:end]
        found, hashed = _slice_codes(_LOWER[part] if lower else part)
        starts.append(found + at)
        codes.append(hashed)
        at = end
    return np.concatenate(codes), np.searchsorted(np.concatenate(starts), begins)


def runs(codes: np.ndarray, length: int, base: np.uint64 = _ODD) -> np.ndarray:
    """Rabin-Karp hashes of every run of ``length`` consecutive codes, independent for different bases."""
    count = max(0, len(codes) - length + 1)
    hashed = np.zeros(count, np.uint64)
    for i in range(length):
        hashed = hashed * base + codes[i:i + count]
    return mix(hashed)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                most: int = 2_000_000) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut Arrow batches into pieces of about ``most`` bytes of text (at least
    one row each), each with its texts as UTF-8."""
    for batch in batches:
        texts = batch.column(column)
        sizes = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0), np.int64))
        at = 0
        while at < len(texts):
            done = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, done + most, "right")))
            yield batch.slice(at, end - at), texts_of(texts.slice(at, end - at))
            at = end


def texts_of(column: pa.Array) -> list[bytes | None]:
    """The column's texts as UTF-8 bytes."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()
