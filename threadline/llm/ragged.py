"""Array helpers for texts and token lists of different lengths, shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that the strings of `column` hold about `max_bytes` per slice.

    A single longer value makes a slice of its own; no value is cut.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def replaced(texts: pa.Array, where: pa.Array, new: list[str | None]) -> pa.Array:
    """The texts with `new` in the places where `where` is true, in order."""
    if not new:
        return texts
    index = np.arange(len(texts))
    index[where.fill_null(False).to_numpy(zero_copy_only=False)] = len(texts) + np.arange(len(new))
    return pa.concat_arrays([texts, pa.array(new, texts.type)]).take(pa.array(index))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Start of each list in the flat array, and the total at the end."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def take_lists(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenates values[start : start + length] for every list, without a Python loop."""
    lengths = lengths.astype(np.int64)
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    shift = np.repeat(starts - (ends - lengths), lengths)
    shift += np.arange(total, dtype=np.int64)
    return values[shift]


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the little-endian bytes of values[bounds[i]:bounds[i+1]]."""
    width = values.dtype.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(bounds * width)),
        pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def distinct_pieces(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The texts split at single spaces: distinct pieces, the piece at each place, places per text."""
    lists = pc.split_pattern(texts, " ")
    coded = lists.flatten().dictionary_encode()
    places = np.diff(lists.offsets.to_numpy())
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), places


def encode_pieces(texts: pa.Array, encode, cache: dict, dtype=np.uint32,
                  limit: int = 500_000) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every text, encoding each distinct space-free piece once.

    `encode` maps a list of pieces to their ids as bytes of `dtype`; `cache`
    keeps those of up to 64 characters from batch to batch, which bounds its
    size, and is emptied when it would pass `limit` entries. Returns the flat ids and the number of ids per text.
    """
    pieces, at, places = distinct_pieces(texts)
    coded = list(map(cache.get, pieces))
    missing = [i for i, ids in enumerate(coded) if ids is None]
    if missing:
        if len(cache) + len(missing) > limit:
            cache.clear()
        for i, ids in zip(missing, encode([pieces[i] for i in missing]), strict=True):
            coded[i] = ids
            if len(pieces[i]) <= 64:
                cache[pieces[i]] = ids
    sizes = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded)) // np.dtype(dtype).itemsize
    lengths = sizes[at]
    per_text = np.diff(offsets(lengths)[offsets(places)])
    flat = np.frombuffer(b"".join(coded), dtype=dtype)
    return take_lists(flat, offsets(sizes)[:-1][at], lengths), per_text
