"""Fingerprints, near-duplicates, repeated lines and benchmark text on small tables made here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm.decontamination import contamination, without_benchmark
from matchlake.llm.fingerprints import fingerprint, likeness
from matchlake.llm.line_dedup import remove_repeated_lines
from matchlake.llm.simhash import close_pairs, near_duplicates, one_of_each_group, text_fingerprint

SCHEMA = "doc_id long, text string, hash long, words string"  # two names that the operators use themselves
ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "no id here"), (None, None), (4, "word"), (4, "word"), (5, "x" * 200_000)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, 7, "extra") for i, t in rows], SCHEMA)


def words(rng, n):
    return " ".join(f"w{k}" for k in rng.integers(0, 5000, n))


@pytest.mark.parametrize("shared", [0, 200, 600, 1000])
def test_likeness_estimates_shared_shingles(spark, shared):
    rng = np.random.default_rng(shared)
    same = words(rng, shared)
    rows = [(f"{same} {words(rng, 1000 - shared)}", f"{same} {words(rng, 1000 - shared)}") for _ in range(8)]
    got = (spark.createDataFrame(rows, "a string, b string")
           .select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("s")).collect())
    parts = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for row in rows for t in row]
    true = np.mean([len(a & b) / len(a | b) for a, b in zip(parts[::2], parts[1::2])])
    assert abs(np.mean([r.s for r in got]) - true) < 0.03


def test_fingerprints_of_odd_texts(spark):
    rows = table(spark, ODD).select("doc_id", fingerprint(F.col("text")).alias("f")).collect()
    assert len(rows) == len(ODD) and all(len(r.f) == len(rows[0].f) for r in rows)
    assert not any(rows[0].f) and rows[5].f == rows[6].f


def test_close_pairs_finds_all(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-2**63, 2**63 - 1, 40)
    prints = {int(b) for b in base}
    for b in base.view(np.uint64):
        for _ in range(6):
            flips = rng.choice(64, rng.integers(1, 5), replace=False).astype(np.uint64)
            prints.add(int((b ^ np.bitwise_or.reduce(np.uint64(1) << flips)).astype(np.int64)))
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    ordered = sorted(prints)
    for distance in (1, 2, 3, 4):
        want = {(a, b) for i, a in enumerate(ordered) for b in ordered[i + 1:]
                if ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
        assert {(r.a, r.b) for r in close_pairs(frame, distance).collect()} == want


def test_close_pairs_never_broadcasts_its_keys(spark):
    """A short table by its size estimate has 64 keys a row."""
    pairs = close_pairs(spark.range(100).withColumnRenamed("id", "print"), 2)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_near_duplicate_groups(spark):
    text = words(np.random.default_rng(3), 3000)
    docs = table(spark, [(9, text), (7, text), (8, text + " end"), (20, words(np.random.default_rng(4), 3000)), *ODD])
    close = (text_fingerprint(text, 3) ^ text_fingerprint(text + " end", 3)).bit_count() <= 2
    got = near_duplicates(docs, shingle=3, distance=2).collect()
    groups = {r.doc_id: r.component_id for r in got if r.doc_id is not None}
    assert len(got) == docs.count() and groups[9] == groups[7] == 7 and groups[20] == 20
    assert groups[8] == (7 if close else 8) and groups[1] == groups[2] == groups[3] == 1
    kept = one_of_each_group(docs, shingle=3, distance=2)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, c in groups.items() if i == c} | {None}
    assert near_duplicates(docs.limit(0)).count() == 0
    other = words(np.random.default_rng(8), 3000)
    repeated = one_of_each_group(table(spark, [(3, text), (5, text), (5, other)]), shingle=3, distance=2)
    assert {(r.doc_id, r.text) for r in repeated.collect()} == {(3, text), (5, other)}


def test_repeated_lines_keep_their_first_place(spark):
    long, other = "one two three four five six seven eight nine ten", "ten nine eight seven six five four three two one"
    docs = table(spark, [(11, f"{long}\nshort line\n{long}"), (12, f"{other}\n{long.upper()}  \nshort line"), (13, long), *ODD])
    got, size = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}, len(long)
    assert got[11].text == f"{long}\nshort line" and [tuple(s) for s in got[11].removed] == [(size + 12, 2 * size + 12)]
    assert got[12].text == f"{other}\nshort line" and [tuple(s) for s in got[12].removed] == [(size + 1, 2 * size + 3)]
    assert got[13].text == "" and got[1].text is None and got[2].text == "" and got[4].removed == []
    assert remove_repeated_lines(docs).count() == docs.count() and remove_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_passages_are_removed_from_the_middle_of_lines(spark):
    rng = np.random.default_rng(6)
    sentences = [f"{words(rng, 9)}." for _ in range(7)]
    pasted, own = " ".join(sentences[:4]) + "\n" + " ".join(sentences[4:]), [f"{words(rng, 12)}." for _ in range(6)]
    texts = [f"{own[0]} {words(rng, 3)} {pasted} {own[1]}", f"{own[2]}\n{own[3]} {pasted} {own[4]}\n{own[5]}", own[0][:40]]
    docs = table(spark, [(20 + i, t) for i, t in enumerate(texts)])
    got = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert got[20].text == texts[0] and got[22].text == texts[2]
    # The first sentence follows other words without a full stop in the first text, so it is another sentence there.
    assert got[21].text == f"{own[2]}\n{own[3]} {sentences[0]} {own[4]}\n{own[5]}"
    assert [texts[1][a:b] for a, b in got[21].removed] == [pasted[len(sentences[0]) + 1:]]


def test_repeated_passages_are_removed_to_their_last_sentence(spark):
    rng = np.random.default_rng(7)
    shared = f"{words(rng, 45)}. {words(rng, 20)}."
    texts = [f"{words(rng, 12)}. {shared} {words(rng, 12)}." for _ in range(2)]
    got = {r.doc_id: r.text for r in remove_repeated_lines(table(spark, [(20 + i, t) for i, t in enumerate(texts)])).collect()}
    assert got == {20: texts[0], 21: texts[1].replace(f"{shared} ", "")}


def test_benchmark_windows_are_all_found(spark):
    rng = np.random.default_rng(5)
    item, short = words(rng, 30).split(), ["tiny", "item", "here"]
    docs = table(spark, [(10, " ".join([words(rng, 50), *item[4:14], words(rng, 50)])), (11, " ".join(["a", *item[4:13], "b"])),
                         (12, "say Tiny, item. HERE and tiny item here"), (13, " ".join(item)), *ODD])
    items = spark.createDataFrame([("b", " ".join(item)), ("a", " ".join(item[2:20])), ("s", " ".join(short)), ("n", None),
                                   (None, words(rng, 40)), ("e", "")], "item_id string, text string")
    got = {r.doc_id: r for r in contamination(docs, items).collect()}
    assert (got[10].n_hit, got[10].items) == (10, ["a", "b"]) and (got[11].n_hit, got[11].items) == (0, [])
    assert (got[12].n_words, got[12].n_hit, got[12].items) == (8, 6, ["s"]) and got[13].n_hit == 30
    assert got[1].n_words == got[2].n_words == 0
    kept = without_benchmark(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    assert contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert contamination(docs.limit(0), items).count() == 0
