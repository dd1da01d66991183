"""Secret scans, source mixing and vector groups."""

from __future__ import annotations

import random

import numpy as np

from stratus.llm.secret_scan import RULES, find_secrets, spans_of, trigram_query
from stratus.llm.source_mix import _with_last, mix_sources, repeat_documents
from stratus.llm.vector_dedup import VISITS, block_links, cells_of, near_vectors, useful_centres

# All credentials in this file are made up.
PIECES = ["password = 'abcdef1'", "Token: token:abcdefg", 'API_KEY:"x+/=_.-9"', "apikey=short", "AKIA" + "ABCD1234" * 2,
          "AKIAshort", "0123456789abcdef01234567", "deadbeef", "é", "日本", "\n", "passwd==abcdefgh", "secret",
          "-----BEGIN RSA PRIVATE KEY-----", "https://user:hunter22@host", "Bearer " + "a1" * 15,
          "eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl", " ", "x"]


def test_spans_equal_plain_search(spark):
    pick = random.Random(6)
    rows = [(n, "".join(pick.choices(PIECES, k=pick.randrange(12)))) for n in range(400)]
    rows += [(900, None), (901, ""), (None, "secret=abcdefgh"), (None, "nothing"), (5, "token=abcdefgh")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    plain = sorted((i or -1, spans_of(t)) for i, t in rows)
    assert sorted((r.doc_id or -1, [tuple(s) for s in r.spans]) for r in found) == plain
    assert {s[3] for _, spans in plain for s in spans} == {rule.kind for rule in RULES}
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_trigram_queries():
    assert trigram_query("(?i)abcd[0-9]+xyz") == [frozenset({"abc", "bcd", "xyz"})]
    assert trigram_query("(foo|barn)x?") == [frozenset({"arn", "bar"}), frozenset({"foo"})]
    assert trigram_query("[0-9a-f]+") == [] and trigram_query("(foo|[ab]+)") == []
    assert trigram_query("(?:tok){2,}en") == [frozenset({"tok"})]


def simple_targets(sizes: dict, weights=(5, 2, 1), most=3.0) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(order)}
    total, capped = sum(sizes.values()), set()
    while True:
        free = [s for s in order if s not in capped]
        left = total - sum(most * sizes[s] for s in capped)
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return share | {s: most * sizes[s] for s in capped}
        capped |= over


def test_mix_meets_targets(spark):
    pick = random.Random(8)
    names = ["a", "b", "c", "Z", "é", None, "empty"]
    rows = [(n, None if pick.random() < 0.02 else " ".join(["w"] * pick.randrange(1, 80)), source, 5)
            for n, source in enumerate(pick.choices(names[:6], weights=[1, 30, 5, 9, 4, 4], k=3000))]
    rows += [(8000, "", "empty", 5), (8001, None, "empty", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mix_sources(docs).collect()
    size = {i: len((t or "").split()) for i, t, _, _ in rows}
    sizes = {s: sum(size[i] for i, _, x, _ in rows if x == s) for s in names}
    targets = simple_targets(sizes)
    taken = dict.fromkeys(names, 0)
    for r in found:
        source = r.document.source
        assert r["size"] == size[r.document.doc_id] and r.source_size == sizes[source] and 0 <= r.copies <= 3
        assert abs(r.target - targets[source]) < 1e-6 * max(1, targets[source])
        taken[source] += r["size"] * r.copies
    assert len(found) == len(rows)
    assert all(abs(taken[s] - targets[s]) <= 80 for s in names), (taken, targets)
    again = {r.document.doc_id: r.copies for r in mix_sources(docs.repartition(7)).collect()}
    assert again == {r.document.doc_id: r.copies for r in found}
    repeated = repeat_documents(docs)
    assert repeated.columns == docs.columns and repeated.count() == sum(again.values())


def test_mix_favours_important_documents(spark):
    docs = spark.createDataFrame([(n, "a b c d", s) for s in "xyz" for n in range(600)], "doc_id long, text string, source string")
    from pyspark.sql import functions as F
    found = mix_sources(docs, importance=F.when(F.col("doc_id") < 300, 4.0).otherwise(1.0)).where("document.source = 'z'").collect()
    some = sum(r.copies for r in found if r.document.doc_id < 300), sum(r.copies for r in found if r.document.doc_id >= 300)
    assert some[0] > 2 * some[1] > 0


def test_what_a_long_document_leaves_open_goes_to_one_that_fits(spark):
    ranked = spark.createDataFrame(
        [(source, size, 0, rank, 0.3, 1000.0) for source in ("a", None) for size, rank in (
            (600, 0.2), (5000, 0.4), (90, 0.5), (380, 0.6), (420, 0.7), (0, None))]
        + [("full", 990, 0, 0.1, 0.3, 1000.0), ("full", 500, 0, 0.5, 0.3, 1000.0)],
        "source string, size long, certain long, rank double, cut double, target double")
    plan = ranked.select("source", "cut").distinct()
    assert {(r["source"], r["last"]) for r in _with_last(ranked, plan).collect()} == {("a", 0.6), (None, 0.6), ("full", None)}


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(empty).collect() == [] and repeat_documents(empty).collect() == []


def test_vectors_equal_brute_force(spark):
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(60, 16))
    vectors = [(centres[pick.integers(60)] + pick.normal(size=16) * pick.choice([0, 0.15, 0.3])).tolist() for _ in range(700)]
    rows = [(n * 2, v, int(pick.integers(3))) for n, v in enumerate(vectors)]
    rows += [(5001, None, 1), (5003, [0.0] * 16, 1), (5005, [float("nan")] + [1.0] * 15, 1), (5007, vectors[0], None),
             (5009, [float("inf")] * 16, 1), (5011, [None] + [1.0] * 15, 1), (5013, [1.0, 2.0], 1), (5015, [2.0, 4.0], 1), (5017, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in near_vectors(table, cell_size=40).collect()}
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:700] + rows[-3:-1]}
    labels = {i: label for i, _, label in rows}
    near = {i: {j for j in units if j != i and labels[i] == labels[j] and len(units[i]) == len(units[j])
                and units[i] @ units[j] >= 0.93} for i in units}
    links, truth = sum(found[i].n_links for i in near), sum(map(len, near.values()))
    assert all(found[i].n_links == len(near[i]) for i in near) and links == truth > 1000
    for i in (5001, 5003, 5005, 5007, 5009, 5011, 5017):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert found[5015].component_id == 5013 and not found[5015].kept
    assert near_vectors(table.limit(0)).collect() == []


def test_links_across_cells_are_all_found(spark):
    """Vectors spread evenly, so that many links cross the borders of cells."""
    units = np.random.default_rng(8).normal(size=(3000, 5))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    table = spark.createDataFrame([(n, u.tolist(), 1) for n, u in enumerate(units)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in near_vectors(table, cell_size=50).collect()}
    assert [found[n] for n in range(3000)] == ((units @ units.T >= 0.93).sum(axis=1) - 1).tolist()


def test_vectors_without_clusters_are_not_copied_to_many_cells():
    units = np.random.default_rng(3).normal(size=(4000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    centres = useful_centres(units, 64, 0.93)
    assert sum(len(cells) - 1 for cells in cells_of(units, centres, 0.93)) <= 1.2 * VISITS * len(units)
    clusters = np.repeat(np.eye(64)[:40], 50, axis=0) + 0.01 * units[:2000]
    clusters /= np.linalg.norm(clusters, axis=1, keepdims=True)
    assert len(useful_centres(clusters, 30, 0.93)) == 30


def test_links_of_blocks_equal_brute_force():
    pick = np.random.default_rng(4)
    units = pick.normal(size=(90, 4))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    copies = pick.integers(1, 5, 90)
    for first in (90, 35):
        linked = units @ units.T >= 0.93
        np.fill_diagonal(linked, False)
        if first < 90:
            linked[:first, :first] = linked[first:, first:] = False
        links, roots = block_links(units[:first], units[first:] if first < 90 else None, copies, 0.93)
        assert links.tolist() == (linked @ copies).tolist()
        reached = np.eye(90, dtype=bool) | linked
        for _ in range(7):
            reached = reached @ reached
        assert roots.tolist() == reached.argmax(axis=1).tolist()
