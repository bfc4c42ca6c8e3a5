"""Hard negatives against the products of all pairs of rows."""

from __future__ import annotations

import math
import random

from ridemart.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label string, row string"


def brute_force(rows):
    usable = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label, _ in rows
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for a, (anchor, x, label) in enumerate(usable):
        if anchor % 4:
            continue
        scored = [(-sum(p * q for p, q in zip(x, y, strict=False)), i, other) for b, (i, y, other) in enumerate(usable) if b != a]
        for p, positive, _ in sorted(s for s in scored if s[2] == label)[:5]:
            fitting = sorted(s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p)
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fitting[:10], 1)]
    return sorted(out)


def found(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(frame, lambda i: i % 4 == 0).collect())


def test_equals_brute_force(spark, monkeypatch):
    draw = random.Random(7)
    # Eighths are exact in floats, so many scores are equal.
    rows = [(i, [draw.randrange(-4, 9) / 8 for _ in range(11)], draw.choice("abc"), "x") for i in range(160)]
    rows += [(8, [0.5] * 11, "a", None), (8, [0.5] * 11, "a", None), (12, [1.0, 0.5], "b", None)]
    rows += [(None, [1.0] * 11, "a", ""), (16, None, "a", ""), (20, [1.0] * 11, None, ""), (24, [], "a", "")]
    rows += [(28, [float("nan")] * 11, "a", ""), (32, [1.0, None], "b", ""), (36, [float("inf")], "b", ""), (40, [1.0], "alone", "")]
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", 16)
    expected = brute_force(rows)
    assert found(spark, rows) == expected and len(expected) > 500


def test_no_vectors(spark):
    assert found(spark, []) == []
