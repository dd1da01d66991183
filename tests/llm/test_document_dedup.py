"""Near-duplicate documents, repeated lines and repeated passages against brute-force versions."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from xxhash import xxh64_intdigest
from stratus.llm.fingerprints import close_fingerprints
from stratus.llm.passage_dedup import merge_windows, remove_repeated_passages
from stratus.llm.simhash_dedup import drop_near_duplicates, near_duplicate_groups
from stratus.operators.components import connected_components

DOCS = "doc_id long, text string, source string"


def groups_of(nodes, linked):
    """Smallest member of each node's group, by trying all pairs."""
    head = {n: n for n in nodes}

    def find(n):
        while head[n] != n:
            n = head[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                low, high = sorted((find(a), find(b)))
                head[high] = low
    return {n: find(n) for n in nodes}


def made_up_texts(count: int, seed: int) -> list[tuple[int, str | None, str]]:
    """Invented texts of common words with copies, near copies, empty and null texts."""
    pick = random.Random(seed)
    words = [f"w{n}" for n in range(400)]
    rows: list[tuple[int, str | None, str]] = []
    for n in range(count):
        kind = pick.random()
        if rows and kind < 0.5 and (old := pick.choice(rows)[1]):
            tokens = old.split(" ")
            for _ in range(pick.choice([0, 0, 1, 2])):
                tokens[pick.randrange(len(tokens))] = pick.choice(words)
            text = " ".join(tokens)
        else:
            text = pick.choice([None, "", "  \n", "Alone", " ".join(pick.choices(words, k=pick.randrange(1, 150)))])
        rows.append((n * 3 + 1, text, "s"))
    return rows


def simple_fingerprint(text: str | None) -> int:
    words = (text or "").lower().split()
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_brute_force(spark):
    rows = made_up_texts(150, 1)
    found = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id)
             for r in near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
    prints = {i: simple_fingerprint(t) for i, t, _ in rows}
    expected = groups_of(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert found == {i: (prints[i], expected[i]) for i in prints}
    kept = drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "source"]
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_close_fingerprints_join_what_is_close(spark, bits):
    pick = random.Random(bits)
    base = [pick.getrandbits(64) for _ in range(12)]
    values = {b ^ sum(1 << x for x in pick.sample(range(64), pick.randrange(4))) for b in base for _ in range(25)}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    links = close_fingerprints(spark.createDataFrame([(v,) for v in signed], "f long"), bits)
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = groups_of(sorted(signed), lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= bits)
    assert {n: found.get(n, n) for n in signed} == expected


def test_empty_table_and_missing_ids(spark):
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).collect() == []
    rows = [(None, "a b c d", None), (5, "a b c d", None), (5, "a b c d", None)]
    assert [r.component_id for r in near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()] == [5, 5, 5]


def simple_passages(rows, width):
    first = {}
    for i, t, _ in rows:
        words = (t or "").split()
        for n in range(len(words) - width + 1):
            run = tuple(words[n:n + width])
            first[run] = min(i, first.get(run, i))
    out = {}
    for i, t, _ in rows:
        words = (t or "").split()
        gone = {n + k for n in range(len(words) - width + 1) if first[tuple(words[n:n + width])] < i for k in range(width)}
        out[i] = (len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone))
    return out


@pytest.mark.parametrize("width", [3, 12, 30])
def test_passages_equal_brute_force(spark, width):
    rows = made_up_texts(150, width)
    found = remove_repeated_passages(spark.createDataFrame(rows, DOCS), width).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == simple_passages(rows, width)


def test_passages_of_rows_without_id_stay(spark):
    text = " ".join(f"w{n}" for n in range(60))
    rows = [(None, text, None), (2, text, None), (2, text, None), (7, text + " more", None), (8, None, None)]
    found = remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (2, 0), (2, 0), (7, 60), (8, 0)]
    assert remove_repeated_passages(spark.createDataFrame([], DOCS)).collect() == []


def test_windows_merge_into_maximal_intervals():
    import numpy as np
    assert merge_windows(np.array([7, 1, 2, 3, 20]), 4) == [(1, 11), (20, 24)]
    assert merge_windows(np.array([], dtype=int), 4) == []
