"""Quality rules and the quality classifier."""

from __future__ import annotations

import random

from stratus.llm.quality_classifier import score_documents
from stratus.llm.quality_rules import (
    STATISTICS, estimate_posteriors, judge_documents, keep_good_documents, statistics, text_statistics,
)
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, stats string, votes long"


def simple_statistics(text: str) -> tuple[int, int, int, int, int]:
    words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    lines = text.split("\n")
    repeated = sum(1 for n, line in enumerate(lines) if line.strip() and line in lines[:n])
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(covered)


def made_up_documents(count: int, seed: int = 2) -> list[tuple[int, str, int]]:
    """Invented documents: good prose, and bad ones full of signs, capitals or repeats."""
    pick = random.Random(seed)
    words = ["the", "rain", "over", "Harbor", "falls", "été", "slowly", "and", "wind", "turns", "north", "again"]
    words += [a + b for a in "bcdfgh" for b in ("ale", "orn", "ist", "une")]
    rows = []
    for n in range(count):
        tokens = pick.choices(words, k=pick.randrange(25, 120))
        good = pick.random() < 0.75
        if not good:
            kind = pick.randrange(3)
            tokens = [[t + "***" for t in tokens], [t.upper() + "!!" for t in tokens], tokens[:6] * 8][kind]
        rows.append((n, "\n".join(" ".join(tokens[i:i + 12]) for i in range(0, len(tokens), 12)), int(good)))
    return rows


def test_statistics_equal_brute_force():
    pick = random.Random(5)
    texts = ["", " \n\t", "é ß\n\né ß"] + ["".join(pick.choices("ab #|\n", k=pick.randrange(80))) for _ in range(300)]
    for text in texts:
        assert text_statistics(text.encode())[:5] == simple_statistics(text), text
    assert text_statistics(None) == (0,) * len(STATISTICS)


def test_rules_keep_good_and_reject_bad(spark):
    rows = made_up_documents(400)
    docs = spark.createDataFrame([(i, t, "own", 7) for i, t, _ in rows] + [(None, None, None, None), (999, "", "x", 1)], DOCS)
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    found = {r.doc_id: (r.stats, r.votes) for r in kept.collect()}
    assert set(found) == {i for i, _, good in rows if good} and set(found.values()) == {("own", 7)}
    judged = judge_documents(docs.select("doc_id", statistics(F.col("text")).alias("stats"))).collect()
    assert {r.doc_id for r in judged if r.kept} == set(found) and len(judged) == 402


def test_empty_table_and_no_votes(spark):
    assert keep_good_documents(spark.createDataFrame([], DOCS)).collect() == []
    assert estimate_posteriors([], [0.9]) == {}


def test_posterior_trusts_the_rule_that_tells_apart():
    """The first rule objects where another does too, the second mostly where the good votes agree."""
    patterns = [((None, None, None, 1, 1), 700), ((None, 0, None, 1, 1), 200), ((0, None, 0, None, None), 90),
                ((0, None, None, 1, None), 3), ((None, 0, None, None, None), 3), ((None,) * 5, 1)]
    found = estimate_posteriors(patterns, [0.8, 0.8, 0.8, 0.7, 0.7])
    assert found[(None, 0, None, 1, 1)] > 0.9 and found[(0, None, 0, None, None)] < 0.1
    assert found[(None,) * 5] == 0.5 >= found[(None, 0, None, None, None)] > found[(0, None, 0, None, None)]


def test_classifier_on_held_out_documents(spark):
    rows = made_up_documents(900)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, good) for i, _, good in rows] + [(1, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in score_documents(docs, labels).collect()}
    truth = {i: good for i, _, good in rows}
    unseen = [i for i in truth if found[i].held_out]
    assert 200 < len(unseen) < 400
    assert sum((found[i].score >= 0.5) == truth[i] for i in unseen) / len(unseen) > 0.95
    assert found[5000].score == found[5001].score and 0 <= found[5000].score <= 1


def test_classifier_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = spark.createDataFrame([(1, "a b"), (None, "c")], "doc_id long, text string")
    assert [r.score for r in score_documents(docs, labels).collect()] == [0.5, 0.5]
    assert score_documents(docs.limit(0), labels).collect() == []
