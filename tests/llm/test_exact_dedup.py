"""Equal texts against a plain grouping, with blocks short enough that small texts have many."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from matchlake.llm import exact_dedup, queries
from matchlake.llm.exact_dedup import equal_texts
from tests.compare import compare

SCHEMA = "doc_id long, text string, hash long, name string"  # two names that the operator uses itself


@pytest.mark.parametrize("block,task_bytes", [(4, 200), (4096, 1 << 26)])
def test_groups_equal_plain_grouping(spark, monkeypatch, block, task_bytes):
    monkeypatch.setattr(exact_dedup, "BLOCK", block)
    monkeypatch.setattr(exact_dedup, "TASK_BYTES", task_bytes)
    rng = random.Random(3)
    texts = ["".join(rng.choice("aAbé ") for _ in range(rng.choice([0, 1, 3, 4, 5, 8, 9, 16, 17, 60]))) for _ in range(150)]
    texts += [None, ""] + ["the same text for many"] * 120 + ["abcd" * 40] * 30 + ["abcd" * 39, "ABCD" * 40 + "a"]
    rng.shuffle(texts)
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups["".join(c.lower() if c.isascii() else c for c in t or "")].append(i)
    want = {i: (max(same), len(same), i == max(same), hashlib.sha256(t.encode()).hexdigest())
            for t, same in groups.items() for i in same}
    got = equal_texts(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert len(got) == len(rows) and {r.doc_id: tuple(r)[1:] for r in got} == want


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "same"), (1, "same"), (None, "same"), (None, "alone"), (2, "x" * 50_000), (2, "x" * 50_000), (2, "other")]
    got = equal_texts(spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 1, True), (1, 3, False), (1, 3, False), (1, 3, True), (2, 1, True), (2, 2, False), (2, 2, True)]
    assert equal_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_documents_match_sql(spark, lake_small):
    assert not compare(queries.equal_documents(spark, lake_small), lake_small, queries.EQUAL_DOCUMENTS_SQL)
