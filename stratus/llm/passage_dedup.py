"""Remove passages that an earlier document already has, found by hashes of token windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stratus.session import stored

#: Odd base of the rolling hashes; arithmetic is modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Words of the shorter windows that anchor the long ones.
ANCHOR = 24


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes of every run of ``width`` hashed words, from running sums; none if there are fewer."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers = np.full(len(words), BASE, np.uint64)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.multiply.accumulate(powers), dtype=np.uint64)])
    back = np.full(n, _inverse(BASE), np.uint64)
    back[0] = 1
    mixed = (sums[width:] - sums[:n]) * np.multiply.accumulate(back)
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def window_anchors(words: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` words the smallest hash of the shorter windows in it.

    Equal windows have equal anchors, and neighbouring windows mostly share
    theirs, so a text has far fewer anchors than windows.
    """
    least = window_hashes(words, min(ANCHOR, width))
    span, need = 1, width - min(ANCHOR, width) + 1
    while span < need:
        step = min(span, need - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    return least


class _Words(dict):
    """Hashes of words, remembered up to a number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxh64_intdigest(word)
        return value


def _hashed(text: bytes | None, known: _Words) -> np.ndarray:
    words = (text or b"").split()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def _anchors(text: Column, width: int) -> Column:
    def batch(texts: pa.Array) -> pa.Array:
        known = _Words()
        return _lists([np.unique(window_anchors(_hashed(t.as_py(), known), width)).view(np.int64) for t in texts])

    return F.arrow_udf(batch, "array<long>")(text.cast("binary"))


def _lists(rows: list[np.ndarray]) -> pa.Array:
    """Array of lists of 64-bit integers."""
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *rows])))


def _anchored_windows(text: Column, anchors: Column, width: int) -> Column:
    """Distinct hashes of the windows whose anchor is listed."""
    def batch(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        known, rows = _Words(), []
        for t, w in zip(texts, wanted):
            words = _hashed(t.as_py(), known)
            listed = np.isin(window_anchors(words, width), w.values.to_numpy().view(np.uint64))
            rows.append(np.unique(window_hashes(words, width)[listed]).view(np.int64))
        return _lists(rows)

    return F.arrow_udf(batch, "array<long>")(text.cast("binary"), anchors)


def merge_windows(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Maximal intervals (start, end) of words covered by windows of ``width`` words."""
    starts = np.unique(starts)
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > width)
    return list(zip(starts[np.concatenate([[0], gaps + 1])].tolist(),
                    (starts[np.concatenate([gaps, [len(starts) - 1]])] + width).tolist()))


def _cut(text: Column, repeats: Column, width: int) -> Column:
    """Struct of the words that stay without the windows whose hashes are listed, joined by one space, their
    number before, and the number removed."""
    kind = pa.struct([("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    def batch(texts: pa.Array, found: pa.Array) -> pa.Array:
        known, rows = _Words(), []
        for t, gone in zip(texts, found):
            words, removed = (t.as_py() or b"").split(), 0
            total, starts = len(words), np.zeros(0, int)
            if gone.is_valid:
                hashes = window_hashes(_hashed(t.as_py(), known), width)
                starts = np.flatnonzero(np.isin(hashes, gone.values.to_numpy().view(np.uint64)))
            for start, end in reversed(merge_windows(starts, width)):
                del words[start:end]
                removed += end - start
            rows.append((b" ".join(words).decode(), total, removed))
        columns = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind))

    return F.arrow_udf(batch, "kept string, n_words long, n_removed long")(text.cast("binary"), repeats)


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """(doc_id, kept, n_words, n_removed) for each row of ``docs`` (doc_id, text; other columns are ignored).

    Words lie between ASCII white space. A word is removed if it lies in a
    window of ``width`` words whose words also start, in this order, somewhere
    in a document with a smaller doc_id; the windows are those of the texts as
    given. ``kept`` has the other words, joined by one space. Texts that are
    null or shorter than a window stay whole, and so do rows without a doc_id,
    which remove nothing either. Rows that share a doc_id do not remove each
    other's words.

    Hashing every window of every text is cheap, moving them all is not. So
    windows are first told apart by their anchors (:func:`window_anchors`): a
    window can only repeat if its anchor occurs in two documents. The hashes of
    all windows with such an anchor are then counted, each with its first
    document. Common passages are combined before they move.
    """
    texts = docs.select("doc_id", "text")
    anchors = stored(texts.where("doc_id IS NOT NULL").select(
        "doc_id", F.explode(_anchors(F.col("text"), width)).alias("anchor")), "passage-anchors")
    common = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where(
        "low < high").select("anchor")
    wanted = anchors.join(common, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    windows = stored(texts.join(wanted, "doc_id").select(
        "doc_id", F.explode(_anchored_windows(F.col("text"), F.col("anchors"), width)).alias("window")),
        "passage-windows")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(
        "first < last").select("window", "first")
    repeats = stored(windows.join(first, "window").where("doc_id > first").groupBy("doc_id").agg(
        F.collect_set("window").alias("windows")), "passage-repeats")
    return texts.join(repeats, "doc_id", "left").select(
        "doc_id", _cut(F.col("text"), F.col("windows"), width).alias("cut")).select("doc_id", "cut.*")
