"""Fingerprints of texts by locally consistent parsing.

A text is cut into phrases, the phrases into longer phrases, and so on until
one is left.  Deterministic coin tossing places each cut by looking at a few
neighbouring symbols only, and a phrase is named by a hash of its content.  So
two texts that share a passage share the names of the phrases inside it,
wherever it stands in either of them.  A fingerprint samples these names.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from belay.llm.shingles import mix, slices

TOSSES = 3  # rounds of coin tossing; they leave labels below 8
LEVEL = 2  # phrases count from this level on; they have about ten characters there
SAMPLES = 128  # names that a fingerprint keeps at most, each as 16 bits
NONE = 0xFFFF  # stands where a fingerprint has no name
SLICE_BYTES = 1 << 18  # of short texts that are parsed together
_STEPS = np.random.default_rng(11).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def merge_runs(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Make each run of equal symbols one symbol, so that neighbours always differ.

    ``first`` marks the first symbol of every text, here and below.
    """
    start = first.copy()
    start[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(start)
    if len(at) == len(names):
        return names, first
    length = np.diff(at, append=len(names)).astype(np.uint64)
    merged, longer = names[at], np.flatnonzero(length > 1)
    merged[longer] = mix(merged[longer] + length[longer] * _STEPS[0])
    return merged, first[at]


def toss(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Small labels that differ between neighbours and depend on ``TOSSES`` symbols before each only."""
    labels = names
    for _ in range(TOSSES):
        differ = np.empty_like(labels)
        differ[1:] = labels[1:] ^ labels[:-1]
        differ[first] = 1
        lowest = differ & (~differ + np.array(1, differ.dtype))
        place = np.bitwise_count(lowest - np.array(1, differ.dtype))
        labels = 2 * place + ((labels & lowest) != 0)
    return labels


def phrases(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level up: the names of the phrases that start at each peak among the labels."""
    labels = toss(names, first)
    start = first.copy()
    # A text's last symbol starts no phrase, so that two symbols always become one phrase.
    start[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~first[2:]
    at = np.flatnonzero(start)
    place = np.arange(len(names)) - np.repeat(at, np.diff(at, append=len(names)))
    return mix(np.add.reduceat(names * _STEPS[place], at)), first[at]


def phrase_names(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The name of each whole text (0 if it is empty), and the names of all phrases that count, with their texts."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    symbols = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    whole = np.zeros(len(texts), np.uint64)
    owner = np.flatnonzero(sizes)  # of the texts that are not down to one phrase yet
    names, first = symbols.astype(np.uint64), np.zeros(len(symbols), bool)
    first[(np.cumsum(sizes) - sizes)[owner]] = True
    found, owners, level = [names[:0]], [owner[:0]], 0
    while len(owner):
        names, first = phrases(*merge_runs(names, first))
        level += 1
        sizes = np.diff(np.flatnonzero(first), append=len(names))
        if level >= LEVEL:
            found.append(names)
            owners.append(np.repeat(owner, sizes))
        done = sizes == 1
        whole[owner[done]] = names[first][done]
        if level < LEVEL:
            found.append(names[first][done])
            owners.append(owner[done])
        left = np.repeat(~done, sizes)
        names, first, owner = names[left], first[left], owner[~done]
    return whole, np.concatenate(found), np.concatenate(owners)


def text_fingerprints(texts: list[str]) -> list[str]:
    """Per text: the name of the whole, then the samples, in hexadecimal digits."""
    whole, names, owners = phrase_names(texts)
    names = mix(names * _STEPS[1])
    place = owners.astype(np.uint64) * np.uint64(SAMPLES) + names % np.uint64(SAMPLES)
    # The least name of each place comes first once place and name are sorted as one number.
    both = np.sort(place << np.uint64(32) | names >> np.uint64(32))
    least = both[np.diff(both >> np.uint64(32), prepend=np.uint64(1 << 32)) != 0]
    samples = np.full(len(texts) * SAMPLES, NONE)
    samples[least >> np.uint64(32)] = (least & np.uint64(0xFFFFFFFF)) % np.uint64(NONE)
    samples = samples.astype(">u2").reshape(len(texts), SAMPLES)
    both = np.concatenate([whole.astype(">u8")[:, None].view(np.uint8), samples.view(np.uint8)], axis=1)
    return [row.tobytes().hex() for row in both]


def likenesses(ones: list[str], others: list[str]) -> np.ndarray:
    """The share of samples that two fingerprints have in common; 1 for equal texts."""
    a, b = (np.frombuffer(bytes.fromhex("".join(x)), ">u2").reshape(len(x), -1) for x in (ones, others))
    filled = ((a[:, 4:] != NONE) | (b[:, 4:] != NONE)).sum(axis=1)
    common = ((a[:, 4:] == b[:, 4:]) & (a[:, 4:] != NONE)).sum(axis=1)
    return np.where((a[:, :4] == b[:, :4]).all(axis=1), 1.0, common / np.maximum(filled, 1))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text.

    Equal texts have equal fingerprints, and texts that differ have different
    ones.  Null counts as empty.  A fingerprint has 528 characters, however
    long the text is.
    """

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        parts = (texts.slice(start, end - start).to_pylist() for start, end in slices(texts, SLICE_BYTES))
        return pa.array([f for part in parts for f in text_fingerprints(part)], pa.string())

    return of(text)


def likeness(one: Column, other: Column) -> Column:
    """How much two fingerprinted texts share, from 0 to 1: about the phrases of both by those of either.

    Null if one of the fingerprints is null.
    """

    @F.pandas_udf("double")
    def of(ones: pd.Series, others: pd.Series) -> pd.Series:
        known = (ones.notna() & others.notna()).to_numpy()
        out = np.full(len(ones), np.nan)
        if known.any():
            out[known] = likenesses(ones[known].tolist(), others[known].tolist())
        return pd.Series(out).where(known, None)

    return of(one, other)
