"""Anchors of texts against a plain version."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stratus.llm.anchors import anchors, fingerprint_documents, likeness, written


def chained(hashes: list[int]) -> int:
    """Spark's hash of several 64-bit integers: each is hashed with the hash so far as seed."""
    return reduce(lambda seed, h: xxh64_intdigest((h % 2**64).to_bytes(8, "little"), seed), hashes, 42)


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def plain_anchors(text: str | None) -> list[tuple[int, int]]:
    words = [xxh64_intdigest(w.encode(), 42) for w in re.findall(r"[^\x20\x09-\x0D]{1,16}", text or "")]
    pairs = [signed(chained(list(p))) for p in zip(words, words[1:])]
    fours = [chained(list(p)) for p in zip(pairs, pairs[2:])]
    eights = [signed(chained(list(p))) for p in zip(fours, fours[4:])]
    found = [(i, eights[i] >> 32) for i in range(len(words) - 7)
             if min(pairs[i:i + 7]) in (pairs[i], pairs[i + 6])]
    return found or [(0, signed(chained(words)) >> 32)] * bool(words)


#: Made-up texts: short and long ones, repeated words, no spaces, letters outside ASCII.
TEXTS = [None, "", " \n\t", "one", "a b c d e f g", "a b c d e f g h", "same " * 40, "ohneleerzeichen" * 30,
         *(" ".join(f"w{i * j % 23}é" for i in range(j)) for j in range(1, 60, 3))]


def test_anchors_equal_a_plain_version(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").withColumn("anchors", F.lit("own"))
    found = {r["doc_id"]: [tuple(a) for a in r["anchors"]] for r in fingerprint_documents(docs).collect()}
    assert found == {n: plain_anchors(text) for n, text in enumerate(TEXTS)}


def test_a_passage_has_the_same_anchors_in_another_place(spark):
    passage = " ".join(f"p{i * i % 101}" for i in range(60))
    docs = spark.createDataFrame([(f"some other start {passage}",), (f"{passage} and another end",)], "text string")
    first, second = ({a["hash"]: a["at"] for a in r[0]} for r in docs.select(anchors()).collect())
    shared = first.keys() & second.keys()
    assert len(shared) >= 53 // 6 and {first[h] - second[h] for h in shared} == {3}


def test_likeness(spark):
    words = [f"x{i * i % 997}" for i in range(300)]
    rows = [("same", words, words), ("two thirds", words, words[:200] + [f"y{i}" for i in range(100)]),
            ("other", words, [f"y{i}" for i in range(300)]), ("none", [], []), ("one", words, [])]
    texts = spark.createDataFrame([(n, " ".join(a), " ".join(b)) for n, a, b in rows], "name string, a string, b string")
    found = dict(texts.select("name", anchors("a").hash.alias("a"), anchors("b").hash.alias("b")).select("name", likeness("a", "b")).collect())
    assert (found["same"], found["other"], found["none"], found["one"]) == (1, 0, 1, 0)
    assert 0.5 < found["two thirds"] < 0.8


def test_written_hashes_keep_their_leading_zeros(spark):
    assert spark.sql("SELECT array(255, -1) AS a").select(written("a")).first()[0] == "000000ffffffffff"
