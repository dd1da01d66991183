"""Importance resampling against a plain version."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from stratus.llm import target_resampling
from stratus.llm.target_resampling import draw_documents, feature_buckets, resample, score_documents, threshold


def plain_buckets(text: str | None) -> list[int]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    features = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return [zlib.crc32(f.encode()) % 10000 for f in features]


def plain_draw(docs: list[tuple[int, str | None]], target: list[str], percent: int, least_words: int) -> dict[int, tuple]:
    s = Counter(b for _, text in docs for b in plain_buckets(text))
    t = Counter(b for text in target for b in plain_buckets(text))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
            for b in range(10000)}
    rows, able = {}, []
    for doc_id, text in docs:
        found = plain_buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        if (len(found) + 1) // 2 >= least_words:
            able.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(able)[:len(able) * percent // 100], 1):
        rows[doc_id][3] = rank
    return {doc_id: tuple(row) for doc_id, row in rows.items()}


#: Made-up texts: several words, empty and null texts, signs between words, letters outside ASCII.
WORDS = "river Stone café 42nd wind-mill the of a; straße\tnight\nBLUE sky".split(" ")
DOCS = [(i * 3, " ".join(WORDS[(i * j + j) % len(WORDS)] for j in range(i % 40))) for i in range(150)] + [
    (1, None), (2, ""), (4, "!? --"), (5, "one"), (7, "İSTANBUL Éa b\x00c")]
TARGET = ["the river of Stone", "night sky; the night", ""]


def test_scores_and_ranks_equal_a_plain_version(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").withColumn("rank", F.lit("own"))
    scored = score_documents(docs, spark.createDataFrame([(t,) for t in TARGET], "text string"))
    found = {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in draw_documents(scored, 25, 20).collect()}
    assert found == plain_draw(DOCS, TARGET, 25, 20)


def test_a_long_text_is_read_in_stretches(monkeypatch):
    text = " ".join(WORDS * 50)
    whole = sorted(plain_buckets(text))
    monkeypatch.setattr(target_resampling, "STRETCH", 10)
    assert sorted(b for _, found in feature_buckets(text.encode()) for b in found.tolist()) == whole


def test_ties_go_to_the_smaller_id(spark):
    rows = spark.range(-40, 60).select(F.col("id").alias("doc_id"), F.lit(30).alias("n_words"),
                                       F.when(F.col("id") % 10 == 0, 9).otherwise(5).cast("long").alias("score"))
    drawn = {r["doc_id"]: r["rank"] for r in draw_documents(rows, 20, 20).where("rank IS NOT NULL").collect()}
    expected = [*range(-40, 60, 10), *[i for i in range(-40, -20) if i % 10][:10]]
    assert drawn == {doc_id: n for n, doc_id in enumerate(expected, 1)}


def test_threshold_is_the_smallest_that_reaches_the_count(spark):
    values = [5, 5, 5, -2**62, 2**62, 7, 9]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert [threshold(rows, F.col("v"), n) for n in (1, 4, 7)] == [sorted(values)[n - 1] for n in (1, 4, 7)]
    assert threshold(rows.where("v = 1"), F.col("v"), 3) is None


def test_empty_tables_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, " ".join(["word"] * 30), 1), (8, " ".join(["word"] * 30), 2)],
                                 "doc_id long, text string, weight int")
    nothing = docs.limit(0)
    assert resample(nothing, docs).collect() == []
    assert draw_documents(score_documents(docs, nothing), 100).where("rank IS NOT NULL").count() == 1
    assert [tuple(r)[::2] for r in resample(docs, docs, percent=100).collect()] == [(8, 2)]


def test_documents_like_the_target_are_drawn_more_often(spark):
    like, unlike = "storm rain cloud wind sun", "bond stock share fund bank"
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, F.repeat(F.lit(like + " "), 5)).otherwise(
        F.repeat(F.lit(unlike + " "), 5)).alias("text"))
    target = spark.createDataFrame([("storm and rain under a cloud wind and sun",)] * 40, "text string")
    drawn = resample(docs, target)
    assert drawn.count() == 500 and drawn.where("doc_id % 2 = 0").count() > 400  # 250 if the text played no part
