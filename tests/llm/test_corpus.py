"""Mixture, licences, tool calls and the corpus pipeline on small tables made here."""

from __future__ import annotations

import json
import random
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from matchlake.llm.licenses import RULES, SENTENCES, scan_licenses
from matchlake.llm.mixture import mix_documents, mix_sources, mixed_documents
from matchlake.llm.tool_calls import link_tool_calls

ODD = [(None, None, None), (1, None, "a"), (2, "", None), (3, "one two", "b"), (3, "one two", "b"), (4, "x" * 100_000, "a")]


def shares(sizes, weights, most):
    """Targets by handing out the excess again until no source is above its limit."""
    order, full = sorted(sizes, key=lambda s: (s is None, s or "")), set()
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_ = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / open_ for s in order}
        new = {s for s in order if target[s] > most * sizes[s] + 1e-9}
        if not new:
            return target
        full |= new


def test_mixture_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i + 10, "w " * rng.randint(1, 400), s) for i, s in enumerate(["a"] * 20 + ["b"] * 500 + ["c"] * 300 + [None] * 60)]
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string, source string")
    got = mix_sources(docs, weights=(5, 2, 1), most=3).collect()
    assert len(got) == len(rows) + len(ODD) and all(0 <= r.taken <= 3 * r.size for r in got)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    want = shares(size, (5, 2, 1), 3)
    for s in size:
        assert abs(target[s] - want[s]) < 1e-6 * want[s] and abs(taken[s] - want[s]) < 0.01 * want[s]
    for s in size:
        given = round(target[s])
        assert taken[s] == given or s == "b"  # two equal rows share what is taken of them
        whole, parts = given // size[s] if size[s] else 0, 0
        for r in (r for r in got if r.source == s and r.size):
            assert whole * r.size <= r.taken <= (whole + 1) * r.size
            parts += r.taken % r.size > 0
        assert parts <= 2  # only the document that the target cuts
    key = lambda r: str(tuple(r))
    assert sorted(map(key, mix_sources(docs.repartition(5), weights=(5, 2, 1), most=3).collect())) == sorted(map(key, got))
    mixed = mixed_documents(docs, weights=(5, 2, 1), most=3)
    assert mixed.count() == docs.count() and mixed.columns == [*docs.columns, "taken"]
    assert mix_sources(docs.limit(0)).count() == 0


def test_licences(spark):
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
              "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit "
              "persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above copyright notice "
              "and this permission notice shall be included in all copies or substantial portions of the Software.")
    docs = spark.createDataFrame([(10, "Some text.\nLicensed under the Apache License, Version 2.0.\nMore."), (11, notice),
                                  (12, "Released under the MIT License. All rights reserved."), (13, "A license is a kind of permission."),
                                  (14, "All rights reserved.\n" * 3)] + [r[:2] for r in ODD], "doc_id long, text string")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert got[10].licenses == ["Apache-2.0"] and got[11].licenses == ["MIT"]
    assert got[11].sentences == ["mit-grant", "mit-notice"]
    assert got[12].licenses == ["MIT", "All-Rights-Reserved"] and got[13].licenses == [] == got[1].licenses
    assert got[14].licenses == ["All-Rights-Reserved"] and scan_licenses(docs).count() == docs.count()
    assert {i for _, run in RULES for i in run} <= set(SENTENCES.values())


def test_small_sources_beside_large_ones_meet_their_targets(spark):
    sizes = {"a": 3_000_000, "b": 3, "c": 7, "d": 40}  # words; the first source dwarfs the others
    docs = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "doc_id long, source string")
    texts = docs.withColumn("text", F.repeat(F.lit("w "), F.create_map(*[F.lit(x) for p in sizes.items() for x in p])[F.col("source")]))
    got = {r.source: (r.taken, round(r.target)) for r in mix_sources(texts, weights=(1, 1, 2, 1), most=3).collect()}
    assert all(taken == target for taken, target in got.values()) and got["b"] == (9, 9)


def test_mix_plays_documents_as_often_as_their_source_needs(spark):
    rows = [(i, " ".join(f"w{i}.{k}" for k in range(i % 7 + 20)), "abc"[i % 3]) for i in range(10, 610)]
    docs = spark.createDataFrame(rows + [(1000, "  few\n words", "tiny")] + ODD[:4], "doc_id long, text string, source string")
    taken = {r.doc_id: r.taken for r in mix_sources(docs, weights=(9, 2, 1), most=3).collect()}
    got = mix_documents(docs, weights=(9, 2, 1), most=3, block=16).collect()
    texts, words = {r.doc_id: r.text for r in docs.collect()}, defaultdict(int)
    for r in got:
        words[r.doc_id] += len(r.text.split())
        assert r.taken == len(r.text.split()) and texts[r.doc_id].startswith(r.text)
    assert words == {i: n for i, n in taken.items() if n}
    assert any(n == 0 for n in taken.values()) and len(got) > len(words)
    half = sorted(got, key=lambda r: r.slot)[:len(got) // 2]
    for s in "abc":  # every stretch of the mix has the sources in proportion
        whole = sum(r.taken for r in got if r.source == s) / sum(r.taken for r in got)
        assert abs(sum(r.taken for r in half if r.source == s) / sum(r.taken for r in half) - whole) < 0.02


GPL = """This program is free software{} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice,
   this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law"""


def test_usual_notices_plain_wrapped_anew_and_in_comments(spark):
    notices = [("GPL-3.0-or-later", GPL.format(":", 3)), ("GPL-2.0-or-later", GPL.format(";", 2)), ("BSD-2-Clause", BSD),
               ("MIT", MIT), ("Apache-2.0", APACHE)]
    forms = [str, lambda t: "/*\n" + "".join(f" * {line}\n" for line in t.split("\n")) + " */\nint x;",
             lambda t: "".join(f"# {line}\n" for line in t.split("\n")), lambda t: "".join(f"// {line}\r\n" for line in t.split("\n")),
             lambda t: t.replace(" General", "\nGeneral").replace(" Software", "\nSoftware")]
    rows = [(name, i, form(text)) for name, text in notices for i, form in enumerate(forms)]
    got = scan_licenses(spark.createDataFrame(rows, "name string, form int, text string")
                        .selectExpr("struct(name, form) AS doc_id", "text")).collect()
    assert {tuple(r.doc_id): r.licenses for r in got} == {(name, i): [name] for name, i, _ in rows}


#: Tools and messages are made up for this test.
TOOLS = [("find", "what", "string", True), ("find", "limit", "integer", False), ("now", None, None, None)]
CALL = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, uses string, message string"


def test_tool_calls_are_ordered_and_checked(spark):
    def call(turn, i, tool="find", arguments='{"what": "x"}', uses=None, conv=1):
        return (conv, turn, "assistant", None, i, tool, arguments, uses, "extra")

    def result(turn, i, conv=1):
        return (conv, turn, "tool", f"result {i}", i, None, None, None, "extra")

    rows = [(1, 0, "user", "hello", *[None] * 4, "extra"), result(1, "a"), call(2, "a", arguments='{"what":"x", "limit": 3}'),
            call(2, "b", uses="a"), result(9, "b"), call(3, "c", uses="b"), result(3, "c"), call(4, "d", arguments='{"limit":"3","who":1}'),
            call(5, "e", "gone", "{}"), call(6, "f", "now", "no json"), result(7, "z"), call(8, "p", uses="q"), call(8, "q", uses="p"),
            call(8, None, "now", "{}"), (None, None, "user", None, *[None] * 4, None), (None, None, "user", None, *[None] * 4, None)]
    chain = [call(1, f"k{i}", "now", "{}", f"k{i - 1}" if i else None, 2) for i in range(40)]
    random.Random(3).shuffle(chain)
    got = link_tool_calls(spark.createDataFrame(rows + chain, CALL), spark.createDataFrame(TOOLS, "tool string, argument string, type string, required boolean")).collect()
    assert len(got) == len(rows) + len(chain)
    assert [json.loads(r.message)["arguments"] for r in got if '"f"' in r.message] == ["no json"]
    place, problems = {}, {}
    for r in got:
        m = json.loads(r.message)
        assert r.message == json.dumps(m, separators=(",", ":"), sort_keys=True, ensure_ascii=False)
        if r.conv_id == 1 and "call_id" in m:
            place[m["call_id"], "tool" in m], problems[m["call_id"], "tool" in m] = r.position, r.problems
    assert place["a", True] < place["a", False] < place["b", True] < place["b", False] < place["c", True] < place["c", False]
    assert problems["a", True] == [] == problems["c", False]
    assert problems["d", True] == ["missing argument what", "unknown argument who", "wrong type of argument limit", "no result"]
    assert problems["e", True][0] == "unknown tool" and problems["f", True][0] == "arguments are no JSON object"
    assert problems["z", False] == ["result without call"] and "circular use of results" in problems["p", True]
    assert [json.loads(r.message)["call_id"] for r in sorted((r for r in got if r.conv_id == 2), key=lambda r: r.position)] == [f"k{i}" for i in range(40)]


def test_pipeline_stages(spark, lake_small):
    docs = spark.read.parquet(f"{lake_small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    odd = spark.createDataFrame([(10**9 + k, t, None, s, None) for k, (_, t, s) in enumerate(ODD)], docs.schema)
    docs = docs.union(odd)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, lake_small).checkpoint()
        assert docs.columns[:5] == columns and 0 < docs.count() <= before + len(ODD)
    assert docs.where("taken > 0").count() > 0.3 * before


FURTHER = {
    "BSD-3-Clause": BSD + "\n3. Neither the name of Foo Inc. nor the names of its contributors may be used to endorse or\n"
    "   promote products derived from this software without specific prior written permission.",
    "LGPL-2.1-or-later": GPL.format(";", "2.1").replace("program", "library", 1).replace("General", "Lesser General"),
    "LGPL-3.0-or-later": GPL.format(";", "3").replace("program", "library", 1).replace("General", "Lesser General"),
    "LGPL-2.0-or-later": GPL.format(";", "2").replace("program", "library", 1).replace("General", "Library General"),
    "AGPL-3.0-or-later": GPL.format(":", "3").replace("General", "Affero General"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy was not given, look here.",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not.",
    "EPL-2.0": "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0.",
    "EPL-1.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
           "provided that the above\ncopyright notice and this permission notice appear in all copies.",
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "Zlib": "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it "
            "and redistribute it\nfreely, subject to the following restrictions:",
    "WTFPL": "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and changing it is "
             "allowed as long as the name is changed.",
    "OFL-1.1": "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "CDDL-1.0": "The contents of this file are subject to the terms of the Common Development and Distribution License.",
    "CC-BY-NC-ND-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "LicenseRef-None": "// SPDX-License-Identifier: LicenseRef-None",
}


def test_further_licences_names_and_tags(spark):
    rows = [(name, text) for name, text in FURTHER.items()]
    rows += [("two", "# SPDX-License-Identifier: (MIT OR Apache-2.0)\nimport os"), ("none", "SPDX-License-Identifier:")]
    got = {r.doc_id: r.licenses for r in scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert got == {name: [name] for name in FURTHER} | {"two": ["MIT", "Apache-2.0"], "none": []}
    assert len({name for name, _ in RULES}) > 30
