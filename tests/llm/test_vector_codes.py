"""Vector codes against plain integer arithmetic, on vectors made here."""

from __future__ import annotations

import math

import numpy as np
import pytest

from matchlake.llm.vector_codes import codebooks_digest, compress_vectors, error_by, exact_products, largest

SCHEMA = "vec_id long, embedding array<float>, label int, error string"  # a name that the operator adds itself


def plainly(rows, parts, entries, rounds, scale):
    """Codes, errors and codebooks by loops over Python integers."""
    whole = {i: [math.floor(float(np.float32(x)) * scale) for x in v] for i, v, *_ in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut.values():
                groups.setdefault(near(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(groups[e]) for c in zip(*groups[e])] if e in groups else entry
                        for e, entry in enumerate(book)]
    found = {i: [near(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([e for _, e in f], sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("spread", [0.2, 20_000.0])
def test_codes_equal_plain_arithmetic(spark, spread):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, spread / 4, 12).clip(-spread, spread).tolist(), int(i % 3) or None, "x") for i in range(90)]
    rows += [(100 + i, rows[i][1], None, None) for i in range(20)]
    want, books = plainly(rows, 4, 6, 3, 4096)
    odd = [(-1, None, 1, ""), (-2, [], 1, ""), (-3, [0.0] * 11 + [None], 1, ""), (-4, [math.nan] * 12, 1, ""),
           (-5, [math.inf] * 12, 1, "")]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    coded, got = compress_vectors(table, parts=4, entries=6, rounds=3)
    assert got.tolist() == books
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want
    assert codebooks_digest(got) == codebooks_digest(np.array(books))
    labels = {i: label for i, _, label, _ in rows}
    for r in error_by(coded, "label").collect():
        assert r.label_error == sum(want[i][1] for i in want if labels[i] == r.label)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0], 1, ""), (1, [0.5, 1.0], 1, ""), (None, [2.0, 2.0], 1, "")], SCHEMA)
    coded, books = compress_vectors(table, parts=2, entries=16)
    assert books.shape == (2, 3, 1) and [(r.code, r.error) for r in coded.where("vec_id = 1").collect()] == [([0, 0], 0)] * 2
    assert compress_vectors(table.limit(0))[0].count() == 0


def test_products_are_exact_up_to_the_limit():
    top = largest(64) - 1
    rows = np.array([[top] * 64, [-top - 1] * 64, [top, -top] * 32])
    want = [[sum(int(x) * int(y) for x, y in zip(a, b)) for b in rows] for a in rows]
    assert exact_products(rows, rows).tolist() == want
