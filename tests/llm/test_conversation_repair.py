"""Repaired conversations against a plain search over all edits. All turns here are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

from matchlake.llm.conversation_repair import cheapest_edits, repair_conversations, transcript_digests

SCHEMA = "conv_id long, turn long, role string, text string, row string, fault int"  # two names that the operator uses


def searched(roles, faults):
    """Least (cost, letters) over all edits that give a good conversation."""
    @cache
    def best(turn, result, inserted):
        found = []
        if turn == len(roles) and re.fullmatch("(s?(ua)+)?", result):
            found.append((0, ""))
        if inserted < 3:
            found += [add(2, "I", best(turn, result + r, inserted + 1)) for r in "ua" if fits(result + r)]
        if turn < len(roles):
            found.append(add(3, "D", best(turn + 1, result, 0)))
            if faults[turn] in " t":
                extra = faults[turn] == "t"
                found += [add(2 + extra, "R", best(turn + 1, result + r, 0)) for r in "ua" if fits(result + r)]
                if fits(result + roles[turn]):
                    found.append(add(extra, "K", best(turn + 1, result + roles[turn], 0)))
        return min(found, default=(float("inf"), ""))

    def add(cost, letter, rest):
        return cost + rest[0], letter + rest[1]

    def fits(result):
        return re.fullmatch("s?(ua)*u?", result)

    return best(0, "", 0)


def test_edits_are_the_cheapest():
    rng = random.Random(4)
    for _ in range(1500):
        n = rng.randrange(7)
        roles, faults = "".join(rng.choices("suaat ", k=n)), "".join(rng.choices("   btd", k=n))
        assert cheapest_edits(roles, faults)[:2] == searched(roles, faults), (roles, faults)


def test_whole_conversations(spark):
    rng = random.Random(5)
    texts = ["Yes.", "no", "What?\n", "", " \t", "ended. But not", "Fine!  ", None, "日本"]
    rows = [(c, rng.choice([None, *range(6)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
             rng.choice(texts), "x", 0) for c in [None, *range(25)] for _ in range(rng.randrange(1, 9))]
    talks = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        talks[c].append((turn is not None, turn, " " if role is None else role, " " if text is None else text))
    table = spark.createDataFrame(rows, SCHEMA)
    report, repaired = repair_conversations(table.repartition(5))
    digests = {r.conv_id: r.sha256 for r in transcript_digests(repaired).collect()}
    assert {r.conv_id for r in report.collect()} == set(talks)
    for r in report.collect():
        turns = sorted(talks[r.conv_id], key=lambda t: (t[0], t[1] or 0, t[2].encode(), t[3].encode()))
        faults, seen = "", set()
        for *_, role, text in turns:
            last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
            faults += "b" if not last else "d" if (role, text) in seen else " " if last[0] in ".!?" else "t"
            seen.add((role, text))
        roles = "".join((t[2] or " ")[0] for t in turns)
        numbers = {t[1] for t in turns if t[0]}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, "bdt"))
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert (r.cost, r.audit) == searched(roles, faults)
        lines, rest = [], iter(turns)
        for edit in r.audit:
            *_, role, text = (None, "") if edit == "I" else next(rest)
            if edit != "D":
                turn = "assistant" if lines and lines[-1].startswith("u") else "user"
                lines.append(f"{role if edit == 'K' else turn}:{text}")
        assert digests.get(r.conv_id, hashlib.sha256().hexdigest()) == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert [d.count() for d in repair_conversations(table.limit(0))] == [0, 0]


def test_long_conversation(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "", 0) for i in range(20_000) if i != 7]
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r)[1:-1] for r in report.collect()] == [(1, 0, 0, 0, 1, 2)] and repaired.count() == 20_000
