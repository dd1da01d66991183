"""Hard negatives against a plain version."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stratus.llm import hard_negatives
from stratus.llm.hard_negatives import bit_planes, first_of, inner_products, mine_hard_negatives, subset_sums


def plain_negatives(rows: list[tuple], every: int) -> set[tuple]:
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, own, label in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, v, other in usable if i != anchor)
        for ps, positive, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(s, i) for s, i, other in scored if other != label and 80 * -ps <= 100 * -s <= 100 * -ps]
            found |= {(anchor, positive, rank, i, -ps, -s) for rank, (s, i) in enumerate(fits[:5], 1)}
    return found


@pytest.mark.parametrize("blocks", [(4096, 512), (50, 3)])
def test_negatives_equal_a_plain_version(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS", blocks[1])
    random = np.random.default_rng(3)
    centres = random.normal(size=(4, 11))
    vectors = [(i, [float(x) for x in np.round(centres[i % 4] + random.normal(size=11) / 2, 1)], i * 7 % 5) for i in range(300)]
    vectors += [(i + 300, vectors[i][1], i % 5) for i in range(40)]  # equal vectors, and so equal scores
    vectors += [(400, None, 1), (401, [1.0] * 11, None), (402, [float("nan")] * 11, 1), (403, [None] + [1.0] * 10, 2),
                (404, [math.inf] + [1.0] * 10, 2), (405, [0.0] * 11, 3), (410, [0.0] * 11, 3), (406, [1.0, 2.0], 1), (407, [], 1)]
    table = spark.createDataFrame([(*v, "x") for v in vectors], "vec_id long, embedding array<float>, label int, rank string")
    found = [tuple(r) for r in mine_hard_negatives(table, every=10).collect()]
    narrow = [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in vectors]
    expected = plain_negatives(narrow, 10)
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 200


def test_table_look_up_gives_exact_inner_products():
    random = np.random.default_rng(1)
    anchors, rows = random.integers(-2**23, 2**23, (5, 19)), random.integers(-2**23, 2**23, (70, 19))
    assert (inner_products(subset_sums(anchors), bit_planes(rows)) == rows @ anchors.T).all()
    assert (inner_products(subset_sums(anchors), bit_planes(0 * rows)) == 0).all()


def test_equal_scores_keep_their_order():
    assert first_of(np.array([3, 5, 5, 1, 5, 3]), 4).tolist() == [1, 2, 4, 0]
    assert first_of(np.array([2, 2]), 5).tolist() == [0, 1]


def test_tables_without_usable_rows(spark):
    table = spark.createDataFrame([(100, None, 1)], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(table).collect() == []
    assert mine_hard_negatives(table.limit(0)).collect() == []
