"""SimHash fingerprints and the links between fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: A 64-bit fingerprint is read as a ring of four 16-bit segments.
SEGMENTS, WIDTH = 4, 16

#: For each byte its eight bits, highest first, as the bytes of one integer: adding these counts eight bits at once.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]
#: Hashes that are added before a count could leave its byte.
_RUN = 255
#: Hashes that are counted at once, so that a very long text needs no more memory.
BLOCK = 65_520


def majority_prints(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Signed 64-bit integers for each run of rows of unsigned hashes: their bits are those set in over half of the run.

    Each column of ``hashes`` gives a column. ``lengths`` are those of the runs,
    one after the other, none empty.
    """
    columns = hashes.shape[1]
    pieces = -(-lengths // _RUN)
    first = np.cumsum(pieces) - pieces
    inside = np.arange(pieces.sum()) - np.repeat(first, pieces)
    starts = np.repeat(np.cumsum(lengths) - lengths, pieces) + inside * _RUN
    sums = np.add.reduceat(_SPREAD[hashes.astype(">u8").view(np.uint8)], starts, axis=0)
    counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 64 * columns), first, axis=0, dtype=np.int64)
    return np.packbits(2 * counts > lengths[:, None], axis=1).view(">i8").astype(np.int64)


def majority_bits(hashes: np.ndarray) -> int:
    """:func:`majority_prints` of a single run of any length, with one column."""
    if len(hashes) <= BLOCK:
        return int(majority_prints(hashes[:, None], np.array([len(hashes)]))[0, 0])
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at:at + BLOCK].astype(">u8").view(np.uint8)
        counts += np.unpackbits(block).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def shared_segment_keys(fingerprint: str) -> str:
    """SQL for the array of keys of which two fingerprints within two bits share at least one.

    Two differing bits over a ring of four segments leave a chain of segments
    whose cumulative differences stay within the proportional budgets 0, 1, 1
    and 2: its first segment agrees, and of the next two at most one differs.
    So two fingerprints can only be within two bits if a segment agrees
    together with one of the two that follow it, which is any of six pairs.
    """
    def segment(i: int) -> str:
        return f"(shiftrightunsigned({fingerprint}, {i * WIDTH}) & 65535L)"

    keys = [f"shiftleft({n}L, {2 * WIDTH}) | shiftleft({segment(i)}, {WIDTH}) | {segment(j)}"
            for n, (i, j) in enumerate(combinations(range(SEGMENTS), 2))]
    return f"array({', '.join(keys)})"


def first_shared_pair(a: int, b: int) -> int:
    """Number of the first key that two fingerprints share; -1 if they share none."""
    same = [not (a ^ b) >> WIDTH * i & (1 << WIDTH) - 1 for i in range(SEGMENTS)]
    return next((n for n, (i, j) in enumerate(combinations(range(SEGMENTS), 2)) if same[i] and same[j]), -1)


def _sharing_a_third(candidates: DataFrame) -> DataFrame:
    """The rows (a, key) whose fingerprint also shares a third of its other bits with one of the same key.

    Two differing bits leave one of three parts unchanged, so no close pair is lost.
    """
    masks = []
    for pair in combinations(range(SEGMENTS), 2):
        others = [b for b in range(64) if b // WIDTH not in pair]
        values = [sum(1 << b for b in others[n::3]) for n in range(3)]
        masks.append([m - (1 << 64) if m >> 63 else m for m in values])
    thirds = F.array(*(F.array(*map(F.lit, some)) for some in masks))[F.shiftright("key", 2 * WIDTH).cast("int")]
    parts = candidates.select("a", "key", F.explode(thirds).alias("mask")).selectExpr(
        "a", "key", "xxhash64(key, mask, a & mask) AS part")
    shared = parts.groupBy("part").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low < high")
    return parts.join(shared.select("part"), "part", "left_semi").select("a", "key").distinct()


def close_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join all fingerprints differing in at most ``max_bits`` (0, 1 or 2) bits.

    ``fingerprints`` has one column of distinct signed 64-bit integers. Two
    fingerprints are in one component of the result exactly if a chain of
    fingerprints, each within ``max_bits`` of the next, leads from one to the
    other. No pairs are formed, so a dense group of near copies costs no more
    per fingerprint than any other:

    1. Candidates are the fingerprints that share a key of segments
       (:func:`shared_segment_keys`) and a third of the other bits with a
       different fingerprint.
    2. The full check of the bits: two fingerprints differ in at most two bits
       exactly if flipping at most one bit in each can make them equal. Each
       candidate is listed under itself and under its neighbours that differ
       in one bit outside the segments it shares, and all that meet there, at
       most 65, are linked to the smallest. For one bit, only what meets a
       fingerprint that is itself present is linked.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    column = fingerprints.columns[0]
    fingerprints = fingerprints.select(F.col(column).alias("a")).where("a is not null")
    if max_bits == 0:
        return fingerprints.select("a", F.col("a").alias("b")).where(F.lit(False))
    keys = fingerprints.select("a", F.explode(F.expr(shared_segment_keys("a"))).alias("key"))
    shared = keys.groupBy("key").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low < high")
    candidates = _sharing_a_third(keys.join(shared.select("key"), "key", "left_semi"))
    flips =[[0] + [1 << b if b < 63 else -(1 << 63) for b in range(64) if b // WIDTH not in pair]
             for pair in combinations(range(SEGMENTS), 2)]
    outside = F.array(*(F.array(*map(F.lit, some)) for some in flips))[F.shiftright("key", 2 * WIDTH).cast("int")]
    met = candidates.select("a", F.explode(outside).alias("flip")).selectExpr("a", "a ^ flip AS meeting")
    centre = F.min("a" if max_bits == 2 else F.when(F.col("a") == F.col("meeting"), F.col("a")))
    return met.select("a", centre.over(Window.partitionBy("meeting")).alias("b")).where("a != b").distinct()
