"""A learned quality score: word vectors by random indexing, pooled per document, and a small network."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

#: Rows of the word table (words share a row by hash) and length of a vector.
ROWS, WIDTH = 1 << 14, 64
#: Neighbours on each side that shape a word's vector.
REACH = 2
#: Labelled documents that the network is trained on, at most. They are chosen by a hash of their id.
TRAINING_ROWS = 20_000

_TOKEN = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\x00-\x20A-Za-z0-9\x80-\xff]+")
#: Rows set apart for what a word is like rather than which word it is.
_CAPITALS, _NUMBER, _AGAIN, _PAIR_AGAIN, _FIRST_WORD = range(5)


class _Rows(dict):
    """Table row of each token, remembered up to a number of tokens."""

    def __missing__(self, token: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        if token.isdigit():
            row = _NUMBER
        elif len(token) > 1 and token.isupper():
            row = _CAPITALS
        else:
            row = _FIRST_WORD + xxh64_intdigest(token.lower()) % (ROWS - _FIRST_WORD)
        self[token] = row
        return row


def token_rows(text: bytes | None, known: _Rows) -> np.ndarray:
    """Table rows of a text's words, numbers and runs of signs.

    A word that repeats the one before it, and a pair of words that the text
    had before, are followed by a row that says so.
    """
    rows = np.fromiter(map(known.__getitem__, _TOKEN.findall(text or b"")), np.int64)
    if len(rows) < 2:
        return rows
    pairs = rows[:-1] * ROWS + rows[1:]
    seen = np.ones(len(pairs), bool)
    seen[np.unique(pairs, return_index=True)[1]] = False
    marks = np.where(rows[:-1] == rows[1:], _AGAIN, np.where(seen, _PAIR_AGAIN, -1))
    return np.concatenate([rows, marks[marks >= 0]])


def index_vectors() -> np.ndarray:
    """The fixed random vector of each row: two ones and two minus ones."""
    places = np.random.default_rng(11).random((ROWS, WIDTH)).argsort(axis=1)[:, :4]
    table = np.zeros((ROWS, WIDTH), np.int64)
    np.put_along_axis(table, places, np.array([1, 1, -1, -1]), axis=1)
    return table


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the neighbours' index vectors for each row that a task has seen."""
    known, index, sums = _Rows(), index_vectors(), np.zeros((ROWS, WIDTH), np.int64)
    for batch in batches:
        for text in batch.column(0):
            rows = token_rows(text.as_py(), known)
            for at in range(0, len(rows), 1 << 16):
                part = rows[max(0, at - REACH):at + (1 << 16)]
                order = np.argsort(part, kind="stable")
                near = np.zeros((len(part), WIDTH), np.int64)
                vectors = index[part]
                for step in range(1, REACH + 1):
                    near[step:] += vectors[:-step]
                    near[:-step] += vectors[step:]
                found, starts = np.unique(part[order], return_index=True)
                if len(found):
                    sums[found] += np.add.reduceat(near[order], starts, axis=0)
    seen = np.flatnonzero(sums.any(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen, pa.int32()), pa.ListArray.from_arrays(
            pa.array(np.arange(len(seen) + 1) * WIDTH, pa.int32()), pa.array(sums[seen].ravel()))], ["word", "context"])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Table of word vectors learned from the column ``text`` of all rows, by random indexing.

    Each task adds up the index vectors around every word of its texts. The
    sums are whole numbers, so their order doesn't matter. The table has a fixed
    size whatever the corpus, a few megabytes, and that is all the driver gets.
    """
    sums = texts.select(F.col("text").cast("binary")).mapInArrow(_contexts, "word int, context array<long>").groupBy(
        "word").agg(F.array(*(F.sum(F.col("context")[n]) for n in range(WIDTH))).alias("context")).toPandas()
    index = index_vectors().astype(np.float64)
    table = index / 2
    if len(sums):
        contexts = np.stack(sums["context"].to_numpy()).astype(np.float64)
        table[sums["word"]] += contexts / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    return table.astype(np.float32)


def pooled(text: bytes | None, table: np.ndarray, known: _Rows) -> np.ndarray:
    """Mean vector of a text's words, and the logarithm of their number; zeros for a text without words."""
    rows = token_rows(text, known)
    if not len(rows):
        return np.zeros(WIDTH + 1, np.float32)
    counts = np.bincount(rows, minlength=1)
    words = np.flatnonzero(counts)
    return np.append(counts[words] @ table[words] / len(rows), np.log1p(len(rows)) / 10).astype(np.float32)


class Network:
    """A hidden layer and a logistic output, trained by gradient descent and calibrated by a temperature."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, rounds: int = 400) -> None:
        """Train on four fifths of the rows; the rest sets the temperature. Without rows all scores are 0.5."""
        random = np.random.default_rng(3)
        self.mean, self.scale = (inputs.mean(axis=0), inputs.std(axis=0) + 1e-6) if len(inputs) else (0, 1)
        size = inputs.shape[1]
        self.layers = [random.normal(0, size ** -0.5, (size, hidden)), np.zeros(hidden),
                       np.zeros(hidden), np.zeros(1)]
        self.temperature = 1.0
        if not len(inputs):
            return
        self.layers[2] = random.normal(0, hidden ** -0.5, hidden)
        x, y = (inputs - self.mean) / self.scale, labels.astype(float)
        check = np.arange(len(x)) % 5 == 4
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.layers]
        train_x, train_y = x[~check], y[~check]
        for turn in range(1, rounds + 1):
            some = random.integers(0, len(train_x), min(2048, len(train_x)))
            bx, by = train_x[some], train_y[some]
            inner = np.tanh(bx @ self.layers[0] + self.layers[1])
            error = (_logistic(inner @ self.layers[2] + self.layers[3]) - by) / len(by)
            back = error[:, None] * self.layers[2] * (1 - inner ** 2)
            steps = [bx.T @ back + 1e-4 * self.layers[0], back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]
            for n, (step, (first, second)) in enumerate(zip(steps, moments)):
                first += 0.1 * (step - first)
                second += 0.001 * (step ** 2 - second)
                self.layers[n] = self.layers[n] - 0.01 * (first / (1 - 0.9 ** turn)) / (
                    np.sqrt(second / (1 - 0.999 ** turn)) + 1e-8)
        if check.any():
            raw, truth = self._raw(x[check]), y[check]
            options = np.geomspace(0.25, 8, 41)
            losses = [np.mean(np.logaddexp(0, np.where(truth > 0, -raw, raw) / t)) for t in options]
            self.temperature = float(options[int(np.argmin(losses))])

    def _raw(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.layers[0] + self.layers[1]) @ self.layers[2] + self.layers[3]

    def score(self, inputs: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1 for each row."""
        return _logistic(self._raw((inputs - self.mean) / self.scale) / self.temperature)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _pooled_column(text: Column, table: np.ndarray) -> Column:
    def batch(texts: pa.Array) -> pa.Array:
        known = _Rows()
        return pa.array([pooled(t.as_py(), table, known) for t in texts], pa.list_(pa.float32()))

    return F.arrow_udf(batch, "array<float>")(text.cast("binary"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them, by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame, table: np.ndarray, rows: int = TRAINING_ROWS) -> Network:
    """Network trained on at most ``rows`` labelled documents that are not held out.

    ``labels`` has doc_id and quality (0 or 1); other labels are left out.
    """
    sample = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id"))).select(
        "doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(  # bounded by ``rows``
        "doc_id", "quality", _pooled_column(F.col("text"), table).alias("vector")).toPandas()
    known = known.sort_values(["doc_id", "quality"])
    return Network(np.stack(known["vector"].to_numpy()) if len(known) else np.zeros((0, WIDTH + 1)),
                   known["quality"].to_numpy())


def score_documents(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, held_out, score) for each row of ``docs`` (doc_id, text; other columns are ignored).

    ``score`` is the probability of good quality, from the text alone. Null and
    empty texts have a score too, the same for all. Without labels all scores
    are 0.5.
    """
    table = word_vectors(docs)
    network = train(docs, labels, table, rows)

    def batch(texts: pa.Array) -> pa.Array:
        known = _Rows()
        if not len(texts):
            return pa.array([], pa.float64())
        return pa.array(network.score(np.stack([pooled(t.as_py(), table, known) for t in texts])))

    return docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                       F.arrow_udf(batch, "double")(F.col("text").cast("binary")).alias("score"))
