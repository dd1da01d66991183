"""Draw the documents whose words and word pairs look most like those of a target collection.

Importance resampling: features (single words and pairs of neighbours) are
hashed to a fixed number of buckets. A bucket's gain is the logarithm of how
much more often the target has it than the documents do; a document's weight is
the mean gain of its features. Random noise added to the weights makes the
documents with the highest scores a sample in which a document's odds follow
its weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.operators.ordering import numbered
from stratus.session import stored

#: Buckets that features are hashed to.
BUCKETS = 10_000
#: Bytes of a text whose features are held at once, so that a very long text needs no more memory.
STRETCH = 1 << 20
#: Thresholds that one counting job tries at once.
THRESHOLDS = 32

#: Letters A-Z become small; ASCII characters other than letters and digits become a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def feature_buckets(text: bytes | None, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """For each stretch of a UTF-8 text: its number of words, and the bucket of every feature that ends in it.

    A feature's bucket is the CRC-32 of its bytes, with one space between two
    words. A pair's checksum goes on from that of its first word.
    """
    plain, start, last = (text or b"").translate(_PLAIN), 0, []
    while start < len(plain):
        end = plain.find(b" ", start + STRETCH)
        end = len(plain) if end < 0 else end
        words = plain[start:end].split()
        start = end
        if words:
            single = list(map(crc32, words))
            pairs = map(crc32, map(b" ".__add__, words if last else words[1:]), chain(last, single))
            yield len(words), np.fromiter(chain(single, pairs), np.int64) % buckets
            last = single[-1:]


def bucket_counts(text: Column, rows: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts; one count for each bucket reaches Spark's driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                for _, found in feature_buckets(value.as_py(), buckets):
                    total += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    counted = rows.select(text.cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():
        total[bucket] = n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the logarithm of each bucket's share in the target over its share in the documents.

    One is added to every count, so a bucket that one side lacks has a gain too.
    """
    all_documents, all_target = int(documents.sum()) + len(documents), int(target.sum()) + len(target)
    return [math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
            for s, t in zip(documents.tolist(), target.tolist())]


def text_weight(text: Column, gains: list[int]) -> Column:
    """Struct (n_words, n_features, weight) of a text; the weight is its features' mean gain, rounded down."""
    table = np.array(gains, np.int64)
    names = ("n_words", "n_features", "weight")

    def weigh(value: bytes | None) -> tuple[int, int, int]:
        words = features = total = 0
        for n, found in feature_buckets(value, len(table)):
            words, features, total = words + n, features + len(found), total + int(table[found].sum())
        return words, features, total // features if features else 0

    def batch(texts: pa.Array) -> pa.Array:
        rows = np.array([weigh(t.as_py()) for t in texts], np.int64).reshape(-1, 3)
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=names)

    return F.arrow_udf(batch, ", ".join(f"{name} long" for name in names))(text.cast("binary"))


def score_documents(docs: DataFrame, target: DataFrame, seed: int = 7) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) for each row of ``docs`` (doc_id, text).

    ``target`` has a column text. Other columns of both are ignored. The score
    is the weight plus Gumbel noise in thousandths, which depends on the doc_id
    and ``seed`` alone, so reruns agree and repeated rows score alike. Null and
    empty texts have weight 0.
    """
    gains = bucket_gains(bucket_counts(F.col("text"), docs), bucket_counts(F.col("text"), target))
    draw = F.expr(f"(double(conv(left(sha2(concat('{seed}:', coalesce(string(doc_id), '')), 256), 8), 16, 10)) + 0.5)"
                  " / 4294967296")
    return docs.select("doc_id", text_weight(F.col("text"), gains).alias("w")).select(
        "doc_id", "w.*", (F.col("w.weight") + F.floor(-1000 * F.log(-F.log(draw)))).alias("score"))


def threshold(rows: DataFrame, value: Column, wanted: int) -> int | None:
    """The smallest whole number that is not below ``value`` in at least ``wanted`` rows; None without rows.

    Found by bisection: each job counts the rows up to several thresholds at
    once and leaves the range between two of them. No row leaves its task.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low is not None and low < high:
        tried = sorted({low + (high - low) * n // THRESHOLDS for n in range(THRESHOLDS)})
        counts = rows.agg(*(F.count_if(value <= F.lit(t)) for t in tried)).first()
        high = min((t for t, n in zip(tried, counts) if n >= wanted), default=high)
        low = max((t + 1 for t, n in zip(tried, counts) if n < wanted), default=low)
    return low


def draw_documents(scored: DataFrame, percent: int = 25, least_words: int = 20) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3, ... for the documents drawn, highest score first; null for the others.

    Of the rows with a doc_id (a whole number) and ``least_words`` words, the
    given percentage is drawn, rounded down; ties go to the smaller doc_id. Rows
    that share a doc_id and score at the very end of the draw are all drawn.
    """
    scored = stored(scored, "scores")
    able = scored.where((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull())
    wanted = able.count() * percent // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    lowest = -threshold(able, -F.col("score"), wanted)
    tied = able.where(F.col("score") == lowest)
    last = threshold(tied, F.col("doc_id"), wanted - able.where(F.col("score") > lowest).count())
    drawn = F.coalesce((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull() & (
        (F.col("score") > lowest) | (F.col("score") == lowest) & (F.col("doc_id") <= last)), F.lit(False))
    return numbered(scored.where(drawn), F.desc("score"), F.asc("doc_id"), name="rank").union(
        scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """The rows of ``docs``, with their own columns, that :func:`draw_documents` draws; rows without a doc_id go."""
    drawn = draw_documents(score_documents(docs, target, seed), percent, least_words)
    return docs.join(drawn.where("rank IS NOT NULL").select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)
