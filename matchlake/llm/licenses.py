"""Recognise licences from the order of the known sentences in a text.

Known licence sentences are looked for in the normalised text, from one possible
start or end of a sentence to another. Such places may also lie within a known
sentence, since notices are wrapped, commented out and punctuated in many ways.
The identifiers found, in order, are matched against rules.
A rule is a run of identifiers that names a licence; a sentence that a rule
has used is not matched again, so longer rules come before their parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Normalised sentence -> identifier. Lower case, one space between words, no punctuation but inner dots.
SENTENCES = {
    "licensed under the apache license version 2.0": "apache-2.0",
    "licensed under the apache license version 2.0 the license": "apache-2.0",
    "licensed under the apache license version 2.0 the license you may not use this file except in compliance with "
    "the license": "apache-2.0-compliance",
    "you may obtain a copy of the license at http www.apache.org licenses license 2.0": "apache-2.0-copy",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "this project is licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the software": "mit-notice",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu general public license version 2": "gpl-2",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation either version 3 of the license or at your option any later "
    "version": "gpl-3-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation either version 2 of the license or at your option any later "
    "version": "gpl-2-later",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd-endorse",
    "licensed under cc by 4.0": "cc-by-4.0",
    "licensed under cc by sa 4.0": "cc-by-sa-4.0",
    "licensed under cc by nc 4.0": "cc-by-nc-4.0",
    "this work is licensed under a creative commons attribution 4.0 international license": "cc-by-4.0",
    "all rights reserved": "all-rights-reserved",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement":
        "bsd-advertising",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
    "public license as published by the free software foundation either version 2.1 of the license or at your option "
    "any later version": "lgpl-2.1-later",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
    "public license as published by the free software foundation either version 3 of the license or at your option "
    "any later version": "lgpl-3-later",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu library general "
    "public license as published by the free software foundation either version 2 of the license or at your option "
    "any later version": "lgpl-2-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general "
    "public license as published by the free software foundation either version 3 of the license or at your option "
    "any later version": "agpl-3-later",
    "this source code form is subject to the terms of the mozilla public license v 2.0": "mpl-2.0",
    "the contents of this file are subject to the mozilla public license version 1.1": "mpl-1.1",
    "the contents of this file are subject to the mozilla public license version 1.1 the license": "mpl-1.1",
    "this program and the accompanying materials are made available under the terms of the eclipse public license v1.0":
        "epl-1.0",
    "this program and the accompanying materials are made available under the terms of the eclipse public license 2.0":
        "epl-2.0",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "0bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "distributed under the boost software license version 1.0": "bsl-1.0",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to "
    "alter it and redistribute it freely subject to the following restrictions": "zlib",
    "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it "
    "is allowed as long as the name is changed": "wtfpl",
    "this font software is licensed under the sil open font license version 1.1": "ofl-1.1",
    "the contents of this file are subject to the terms of the common development and distribution license": "cddl-1.0",
    "the contents of this file are subject to the terms of the common development and distribution license the license":
        "cddl-1.0",
    "this work is licensed under a creative commons attribution sharealike 4.0 international license": "cc-by-sa-4.0",
    "this work is licensed under a creative commons attribution noncommercial 4.0 international license": "cc-by-nc-4.0",
    "this work is licensed under a creative commons attribution noderivatives 4.0 international license": "cc-by-nd-4.0",
    "this work is licensed under a creative commons attribution noncommercial sharealike 4.0 international license":
        "cc-by-nc-sa-4.0",
    "this work is licensed under a creative commons attribution noncommercial noderivatives 4.0 international license":
        "cc-by-nc-nd-4.0",
}

#: Places for names inside known sentences: what a notice may say there, and what the known sentence says.
NAMED = {
    r"neither the names? (?:of )?(?:[^ |]+[ |]+){1,20}?nor the names of (?:its|the|any|other)[ |]+contributors":
        "neither the name of the copyright holder nor the names of its contributors",
}
#: A tag that names licences by their standard identifiers, and what else such a tag holds.
TAG = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() -]*[A-Za-z0-9.+)])"
TAG_WORDS = ("", "OR", "AND", "WITH")

#: (licence, identifiers in order), matched from the top.
RULES = (
    ("Apache-2.0", ("apache-2.0-compliance", "apache-2.0-copy")),
    ("Apache-2.0", ("apache-2.0-compliance",)),
    ("Apache-2.0", ("apache-2.0",)),
    ("MIT", ("mit", "mit-grant", "mit-notice")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0-or-later", ("gpl-3-later",)),
    ("GPL-2.0-or-later", ("gpl-2-later",)),
    ("GPL-3.0-only", ("gpl-3",)),
    ("GPL-2.0-only", ("gpl-2",)),
    ("CC-BY-4.0", ("cc-by-4.0",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4.0",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4.0",)),
    ("CC-BY-ND-4.0", ("cc-by-nd-4.0",)),
    ("CC-BY-NC-SA-4.0", ("cc-by-nc-sa-4.0",)),
    ("CC-BY-NC-ND-4.0", ("cc-by-nc-nd-4.0",)),
    ("LGPL-2.0-or-later", ("lgpl-2-later",)),
    ("LGPL-2.1-or-later", ("lgpl-2.1-later",)),
    ("LGPL-3.0-or-later", ("lgpl-3-later",)),
    ("AGPL-3.0-or-later", ("agpl-3-later",)),
    ("MPL-1.1", ("mpl-1.1",)),
    ("MPL-2.0", ("mpl-2.0",)),
    ("EPL-1.0", ("epl-1.0",)),
    ("EPL-2.0", ("epl-2.0",)),
    ("ISC", ("isc",)),
    ("0BSD", ("0bsd",)),
    ("Unlicense", ("unlicense",)),
    ("BSL-1.0", ("bsl-1.0",)),
    ("Zlib", ("zlib",)),
    ("WTFPL", ("wtfpl",)),
    ("OFL-1.1", ("ofl-1.1",)),
    ("CDDL-1.0", ("cddl-1.0",)),
    ("All-Rights-Reserved", ("all-rights-reserved",)),
)

#: Where a sentence may start or end: after a stop and white space, or where a line starts anew with a capital, digit or
#: list mark, behind comment marks if there are any.
SENTENCE_END = r"(?<=[.!?:;])\s+|\n[\s*#/;%!<>-]*(?=[\p{Lu}0-9])|\n\s*(?=[*(•-])"
#: Every known sentence has one of these words; only texts with one are searched.
ANCHORS = ("licens", "permission", "rights reserved", "redistribut", "public domain")
#: A known sentence between two places marked ``|``, the longest that fits.
KNOWN = r"(?<=\|)(?:" + "|".join(s.replace(".", r"\.").replace(" ", "[ |]+") for s in sorted(
    SENTENCES, key=len, reverse=True)) + r")(?=\|)"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences in a text, in order."""
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    marked = F.concat(F.lit("|"), F.regexp_replace(F.translate(text, "|", " "), SENTENCE_END, "|"), F.lit("|"))
    plain = F.regexp_replace(F.lower(marked), r"[^a-z0-9.|]+|\.(?![a-z0-9])", " ")
    plain = F.regexp_replace(plain, r" *\|[ |]*", "|")
    for place, usual in NAMED.items():
        plain = F.regexp_replace(plain, place, usual)
    sentences = F.regexp_extract_all(plain, F.lit(KNOWN), F.lit(0))
    ids = F.transform(sentences, lambda s: known[F.regexp_replace(s, "[ |]+", " ")])
    return F.when(F.rlike(text, F.lit(f"(?i){'|'.join(ANCHORS)}")), ids)


def match_rules(ids: Column) -> Column:
    """Licences whose rules match the identifiers, each once, in the order of the rules."""
    def marked(names):
        return "".join(f"<{name}>" for name in names)

    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(marked(run)).alias("run")) for name, run in RULES])
    start = F.struct(F.concat_ws("", F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">")))).alias("left"),
                     F.array().cast("array<string>").alias("names"))

    def step(state: Column, rule: Column) -> Column:
        return F.struct(F.replace(state["left"], rule["run"], F.lit("<>")).alias("left"),
                        F.when(F.contains(state["left"], rule["run"]), F.array_union(state["names"], F.array(rule["name"])))
                        .otherwise(state["names"]).alias("names"))

    return F.aggregate(rules, start, step, lambda state: state["names"])


def tagged_licenses(text: Column) -> Column:
    """Standard identifiers in the licence tags of a text, each once."""
    words = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TAG), F.lit(1)), lambda t: F.split(t, "[ ()]+")))
    return F.when(F.contains(text, F.lit("SPDX-License-Identifier:")), F.array_except(words, F.array(*map(F.lit, TAG_WORDS))))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its id, ``sentences`` (identifiers in order) and ``licenses``.

    Licences found by sentences come first, then those that only tags name. A null or blank text has neither. Nothing is shuffled: rows equal in all
    columns give equal results, and a document's length sets its own cost only.
    """
    ids = F.coalesce(sentence_ids(F.col(text)), F.array().cast("array<string>"))
    none = F.array().cast("array<string>")
    found = F.when(F.size("sentences") > 0, match_rules(F.col("sentences"))).otherwise(none)
    return (docs.select(F.col(key), ids.alias("sentences"), F.coalesce(tagged_licenses(F.col(text)), none).alias("_tagged"))
            .select(key, "sentences", F.array_union(found, "_tagged").alias("licenses")))
