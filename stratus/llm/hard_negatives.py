"""Mine hard negatives: vectors of another label that score nearly as high as an anchor's own kind.

Scores are exact inner products of whole numbers, found by table look-up in
the manner of the Four Russians. The components of a candidate are cut into bit
planes, and eight components of a plane make one byte. For each anchor and each
group of eight components a table holds the sums of all 256 subsets, so a byte
looks up its share of the product, and the planes are added with shifts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.session import stored

#: Candidates and anchors that are scored at once.
CANDIDATES, ANCHORS = 4096, 512
#: Components are taken in steps of one part in so many.
STEPS = 256
#: Vectors with a component of this size or more are left out, so that every score fits 64 bits.
LIMIT = 1 << 15


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For rows of whole numbers: the sums of all subsets of eight components, (groups, 256, anchors)."""
    grouped = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).reshape(len(anchors), -1, 8)
    sums = np.zeros((grouped.shape[1], 256, len(anchors)), np.int64)
    for n in range(8):
        sums[:, 1 << n:2 << n] = sums[:, :1 << n] + grouped[:, :, n].T[:, None]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """The bits of whole numbers, lowest plane first and the sign last, eight components a byte: (planes, groups, rows)."""
    width = int(np.maximum(rows, ~rows).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((rows >> n & 1).astype(np.uint8), axis=1, bitorder="little").T for n in range(width)])


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact inner product of each candidate (row) with each anchor (column)."""
    total = np.zeros((planes.shape[2], sums.shape[2]), np.int64)
    for n in reversed(range(len(planes))):
        total <<= 1
        for table, bytes_ in zip(sums, planes[n]):
            if n == len(planes) - 1:  # the sign's plane counts negative
                total -= table[bytes_]
            else:
                total += table[bytes_]
    return total


def first_of(scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, highest first; of equal ones the earlier place first."""
    places = np.arange(len(scores))
    if len(scores) > most:
        places = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return places[np.argsort(-scores[places], kind="stable")][:most]


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, steps) for the vectors that can be compared."""
    return vectors.where("label IS NOT NULL AND embedding IS NOT NULL").where(
        f"forall(embedding, x -> coalesce(abs(x) < {LIMIT}, false))").select(
        "vec_id", "label", F.expr(f"transform(embedding, x -> int(floor({STEPS} * double(x))))").alias("steps"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lists), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return rows


#: Gets an anchor's row, the candidates' ids and their scores, in order of id; yields rows of the result.
Choice = Callable[[dict, np.ndarray, np.ndarray], Iterator[tuple]]


def _scored(vectors: DataFrame, anchors: DataFrame, same_label: bool, choose: Choice, schema: str) -> DataFrame:
    """What ``choose`` takes from every block of ``vectors`` for each anchor, whose label is the candidates' own or not.

    Each block of anchors meets each block of vectors in a group of its own.
    Anchors are a stated set of queries; only what is chosen leaves a group.
    """
    blocks = max(1, -(-vectors.count() // CANDIDATES))
    rounds = max(1, -(-anchors.count() // ANCHORS))
    tasks = min(blocks * rounds, 10_000)
    block, turn = f"int(pmod(xxhash64(vec_id), {blocks}))", f"int(pmod(xxhash64(vec_id), {rounds}))"
    candidates = vectors.withColumn("block", F.expr(block)).withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))))
    queries = anchors.withColumn("turn", F.expr(turn)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    columns = [part.split()[0] for part in schema.split(", ")]

    def score(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(rows) and len(asked):
            rows = rows.sort_by("vec_id")
            width = max(int(np.max(t["steps"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))) for t in (rows, asked))
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            planes, sums = bit_planes(_matrix(rows["steps"], width)), subset_sums(_matrix(asked["steps"], width))
            own = asked["label"].to_numpy()
            details = asked.drop_columns(["steps"]).to_pylist()
            for label in np.unique(own):
                met = np.flatnonzero((labels == label) == same_label)
                which = np.flatnonzero(own == label)
                scores = inner_products(sums[:, :, which], planes[:, :, met]).T
                for anchor, mine in zip(which, scores):
                    found += choose(details[anchor], ids[met], mine)
        values = zip(*found) if found else [[] for _ in columns]
        return pa.table({c: pa.array(v, pa.int64()) for c, v in zip(columns, values)})

    return candidates.repartition(tasks, "block", "turn").groupBy("block", "turn").cogroup(
        queries.repartition(tasks, "block", "turn").groupBy("block", "turn")).applyInArrow(score, schema)


def mine_hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5,
                        least: int = 80, most: int = 100) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from ``vectors`` (vec_id, embedding, label).

    Anchors are the vectors whose vec_id is divisible by ``every``. An anchor's
    positives are the other vectors of its label that score highest with it.
    For each positive come the highest vectors of other labels whose score lies
    between ``least`` and ``most`` percent of the positive's, ranked from 1.
    Equal scores are in order of vec_id.

    All vectors are scored, in blocks. Components are rounded down to steps of
    1/256. A vector takes no part if it or its label is null, or if a component
    is null, not finite, or 32,768 or more in size. A shorter vector counts as
    ending in zeros. Rows with the anchor's vec_id never answer it; other
    repeated rows are taken as often as they occur. Other columns are ignored.
    """
    usable = stored(_usable(vectors), "whole-vectors")
    anchors = usable.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])

    def choose_positives(anchor: dict, ids: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        others = np.flatnonzero(ids != anchor["vec_id"])
        for n in others[first_of(scores[others], positives)]:
            yield anchor["vec_id"], ids[n], scores[n]

    def choose_negatives(anchor: dict, ids: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        for positive in anchor["positives"]:
            near = np.flatnonzero((least * positive["score"] <= 100 * scores) & (100 * scores <= most * positive["score"]))
            for n in near[first_of(scores[near], negatives)]:
                yield anchor["vec_id"], positive["place"], positive["id"], positive["score"], ids[n], scores[n]

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    liked = _scored(usable, anchors, True, choose_positives, "anchor_id long, id long, score long").withColumn(
        "place", F.row_number().over(best)).where(F.col("place") <= positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("place", "id", "score")).alias("positives"))
    asked = stored(anchors.join(liked, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors-with-positives")
    hardest = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return _scored(usable, asked, False, choose_negatives, "anchor_id long, place long, positive_id long, "
                   "positive_score long, negative_id long, negative_score long").withColumn(
        "rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
