"""Whole texts a column at a time: filters, words, shingle sets and minimum hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

# Odd multipliers of a fixed generator: the same in every task and run.
_GENERATOR = np.random.default_rng(20240501)
_STEPS = _GENERATOR.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SLICE_BYTES = 4 << 20


def slices(texts: pa.Array, most: int = _SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``most`` bytes of text, or of one longer text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def keep_texts(docs: DataFrame, wanted: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose whole text ``wanted`` accepts, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                part = batch.slice(start, end - start)
                yield part.filter(pa.array(wanted(part["text"])))

    return docs.mapInArrow(keep, docs.schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts in order, and each text's number of words.

    Words are runs of anything but space and \\t to \\r, with A-Z lower-cased.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = parts.flatten()
    owner = pc.list_parent_indices(parts).to_numpy(zero_copy_only=False)
    filled = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    encoded = flat.dictionary_encode()
    known = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in encoded.dictionary.cast(pa.binary()).to_pylist()),
                        dtype=np.uint64, count=len(encoded.dictionary))
    codes = encoded.indices.to_numpy(zero_copy_only=False)[filled]
    return known[codes], np.bincount(owner[filled], minlength=len(texts))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct ``width``-word shingles of each text, as 64-bit hashes.

    A text of fewer words is one shingle; a null text or one without words
    has none.
    """
    words, counts = word_hashes(texts)
    rolled = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        if len(words) > k:
            rolled[: len(words) - k] += words[k:] * _STEPS[k]
    rolled = mix(rolled)
    out, at = [], 0
    for n in counts.tolist():
        if n >= width:
            s = np.sort(rolled[at:at + n - width + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif n:
            whole = (words[at:at + n] * _STEPS[:n]).sum(dtype=np.uint64) + np.uint64(n)
            out.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            out.append(words[:0])
        at += n
    return out


def minima(sets: list[np.ndarray], hashes: int, block: int = 1 << 15) -> np.ndarray:
    """The 32-bit minima of ``hashes`` hash functions over each (non-empty) set."""
    factors = np.random.default_rng(7).integers(0, 2**63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(sets), hashes), dtype=np.uint64)
    start = 0
    while start < len(sets):
        end, total = start, 0
        while end < len(sets) and (end == start or total + len(sets[end]) <= block):
            total += len(sets[end])
            end += 1
        values = np.concatenate(sets[start:end])
        bounds = np.cumsum([0, *(len(s) for s in sets[start:end - 1])])
        product = np.empty_like(values)
        for i, factor in enumerate(factors):
            np.multiply(values, factor, out=product)
            out[start:end, i] = np.minimum.reduceat(product, bounds)
        start = end
    return out >> np.uint64(32)
