"""Words, shingles, running totals and components against plain versions."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchlake.llm.components import connected_components
from matchlake.llm.spread import total_before
from matchlake.llm.words import ALPHANUMERIC, PRINTED, WORD, alphanumeric_words, folded, word_hashes


@given(st.text(alphabet="aAbBé \n\t.,-9ß𝄞", max_size=60))
@settings(max_examples=200, deadline=None)
def test_word_hashes_follow_the_words(text):
    plain = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    for table, pattern in ((PRINTED, WORD), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        words, hashes = re.findall(pattern, plain), word_hashes(folded(text), table)
        assert len(hashes) == len(words)
        assert len(set(hashes.tolist())) == len(set(words))
    assert [w.decode() for w in alphanumeric_words(text)] == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)


def test_hashes_do_not_depend_on_where_a_long_text_is_cut():
    words = ["w%d" % (i % 1000) for i in range(400_000)]
    hashes = word_hashes(" ".join(words).encode(), PRINTED)
    assert len(hashes) == len(words) and len(np.unique(hashes)) == 1000
    assert (hashes[:1000] == hashes[399_000:]).all()


def test_total_before_sums_over_chunks(spark):
    rows = spark.createDataFrame([(g, i // 3, i, i * g) for g in (1, 2) for i in range(20)], "g int, c int, i int, v int")
    got = {(r.g, r.i): r.t for r in total_before(rows, "g", "c", [F.col("i")], "v", "t").collect()}
    assert got == {(g, i): g * sum(range(i)) for g in (1, 2) for i in range(20)}


def test_components_of_chains_rings_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    ring = [(100 + i, 100 + (i + 1) % 7) for i in range(7)]
    star = [(200, 200 + i) for i in range(1, 30)]
    links = spark.createDataFrame(chain + ring + star + chain, "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    want = {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 7)} | {200 + i: 200 for i in range(1, 30)}
    assert got == want
    assert connected_components(links.limit(0)).count() == 0
