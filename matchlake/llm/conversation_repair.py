"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn and then user and
assistant turns by pairs. Each turn is reduced to a *sign*: its role and its
fault. What the rest of a conversation costs depends only on the signs to come
and on the role before them, so conversations are read from the end through an
automaton that they all share: places with the same signs to come are one node,
and so are those whose rest asks for the same edits at the same extra cost. For
each role that can stand before it, a node holds its cost and its best edit,
found once when the node is made. Reading on from the first node gives the
whole list of edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from matchlake.llm.spread import saved

#: A character that isn't white space.
PRINTED = r"[^\x20\x09-\x0D]"
#: A text whose last printed character ends no sentence.
UNFINISHED = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"
SOUND, BLANK, DUPLICATE, TRUNCATED = " bdt"
#: The role that must follow each role; "" is the start, which also allows a system turn.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
PLACES = {role: i for i, role in enumerate(NEXT)}
KEEP, REROLE, DELETE, INSERT, STOP = "KRDI."
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Added for a truncated turn that stays.
LEFT_TRUNCATED = 1
#: Neighbouring turns put together before they meet the rest of their conversation (a power of two).
STRETCH_BITS = 12


class Node(NamedTuple):
    """For each role of ``NEXT`` before this place: what the rest costs above the least, and its first edit."""

    costs: tuple[int, ...]
    edits: str


def _node(choices: dict[str, tuple[int, str]]) -> Node:
    """The cheaper of each choice and inserting turns first; among equals the first letter wins."""
    for _ in NEXT:
        choices = {role: min(choice, (choices[NEXT[role]][0] + COSTS[INSERT], INSERT)) for role, choice in choices.items()}
    least = min(cost for cost, _ in choices.values())
    return Node(tuple(cost - least for cost, _ in choices.values()), "".join(edit for _, edit in choices.values()))


#: Behind the last turn, where only the start and an assistant may stand.
END = _node({role: (0 if role in ("", "a") else 99, STOP) for role in NEXT})


@cache
def node_before(role: str, fault: str, after: Node) -> Node:
    """The node of a turn with this role's initial and fault, followed by ``after``."""
    rest, choices = dict(zip(NEXT, after.costs)), {}
    extra = LEFT_TRUNCATED if fault == TRUNCATED else 0
    for before, follows in NEXT.items():
        options = [(COSTS[DELETE] + rest[before], DELETE)]
        if fault in (SOUND, TRUNCATED):
            options.append((COSTS[REROLE] + extra + rest[follows], REROLE))
            if role == follows or (role == "s" and not before):
                options.append((COSTS[KEEP] + extra + rest[role], KEEP))
        choices[before] = min(options)
    return _node(choices)


def cheapest_edits(roles: str, faults: str) -> tuple[int, str, list[str]]:
    """Cost and letters of the edits, and the last role's initial after each, for turns given by initials and faults."""
    nodes = [END]
    for role, fault in zip(reversed(roles), reversed(faults)):
        bad = fault in (BLANK, DUPLICATE)
        nodes.append(node_before("" if bad or role not in PLACES else role, BLANK if bad else fault, nodes[-1]))
    cost, edits, results, role, turn = 0, [], [], "", 0
    while (edit := nodes[len(roles) - turn].edits[PLACES[role]]) != STOP:
        if edit != DELETE:
            role = roles[turn] if edit == KEEP else NEXT[role]
        cost += COSTS[edit]
        if edit in (KEEP, REROLE) and faults[turn] == TRUNCATED:
            cost += LEFT_TRUNCATED
        turn += edit != INSERT
        edits.append(edit)
        results.append(role)
    return cost, "".join(edits), results


def _repair(stretches: pd.Series) -> pd.DataFrame:
    """Edits and steps of conversations given as stretches of neighbouring turns."""
    rows = []
    for found in stretches:
        found = sorted(found, key=lambda s: s["start"])
        roles, faults = ("".join(s[part] for s in found) for part in ("roles", "faults"))
        cost, audit, results = cheapest_edits(roles, faults)
        turns = (s["start"] + i for s in found for i in range(len(s["roles"])))
        steps = [{"edit": edit, "role": role, "row": None if edit == INSERT else next(turns)} for edit, role in zip(audit, results)]
        rows.append({"blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
                     "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
                     "cost": cost, "audit": audit, "steps": [s for s in steps if s["edit"] != DELETE]})
    return pd.DataFrame(rows)


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is wrong with every conversation, and the repaired turns.

    The report has a row for each conversation: its id, ``gaps`` (turn numbers
    missing between the first and the last), ``blank``, ``duplicate`` and
    ``truncated`` turns (each by its first fault), ``illegal`` pairs of
    neighbouring roles, and the ``cost`` and letters (``audit``) of the cheapest
    edits: K(eep), R(erole), D(elete), I(nsert). The repaired turns have the id,
    ``place``, ``edit``, ``role`` and ``text``, which is empty if inserted.

    Turns are taken by number, nulls first, then by role and text. A null role
    or text is a blank one. A null id is one conversation. Turns are sorted by
    ranges, so a long conversation is spread over tasks; only a letter for
    each of its turns and edits meets in one.
    """
    rows = turns.select(F.struct(F.col(conversation).alias("id")).alias("talk"), F.col(turn).alias("turn"),
                        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    order = ["talk", "turn", "role"]
    rows = saved(rows.repartitionByRange(*order, F.substring("text", 1, 32)).sortWithinPartitions(*order, "text")
                 .withColumn("row", F.monotonically_increasing_id()))
    new = rows.groupBy("talk", "role", "text").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("new"))
    fault = (F.when(~F.rlike("text", F.lit(PRINTED)), BLANK).when(F.col("new").isNull(), DUPLICATE)
             .when(F.rlike("text", F.lit(UNFINISHED)), TRUNCATED).otherwise(SOUND))
    signs = rows.join(new, "row", "left").select(
        "talk", "row", F.rpad(F.substring("role", 1, 1), 1, " ").alias("role"), fault.alias("fault"))
    listed = F.array_sort(F.collect_list(F.struct("row", "role", "fault")))
    stretches = (signs.groupBy("talk", F.shiftright("row", STRETCH_BITS).alias("stretch")).agg(listed.alias("turns"))
                 .select("talk", F.struct(F.col("turns")[0]["row"].alias("start"), F.array_join("turns.role", "").alias("roles"),
                                          F.array_join("turns.fault", "").alias("faults")).alias("stretch")))
    solve = F.pandas_udf(_repair, "struct<blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string,"
                                  "steps:array<struct<edit:string,role:string,row:long>>>")
    solved = saved(stretches.groupBy("talk").agg(F.collect_list("stretch").alias("all")).select("talk", solve("all").alias("found"))
                   .select("talk", "found.*"))
    gaps = rows.groupBy("talk").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    report = solved.drop("steps").join(gaps, "talk").select(
        F.col("talk.id").alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    steps = solved.select("talk", F.posexplode("steps").alias("place", "step")).select("talk", "place", "step.*")
    own = rows.select("row", F.col("role").alias("own"), "text")
    given = F.when(F.col("edit") == KEEP, F.col("own")).when(F.col("role") == "u", "user").otherwise("assistant")
    repaired = steps.join(own, "row", "left").select(
        F.col("talk.id").alias(conversation), "place", "edit", given.alias(role), F.coalesce("text", F.lit("")).alias(text))
    return report, repaired


def transcript_digests(turns: DataFrame, conversation: str = "conv_id", place: str = "place", role: str = "role",
                       text: str = "text") -> DataFrame:
    """SHA-256 (``sha256``, hexadecimal) of every conversation's lines ``role:text``, joined by line breaks.

    Turns stream through in order, so a long conversation needs no memory.
    """
    key = turns.schema[conversation].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present, running = None, None
        for batch in batches:
            done = []
            for talk, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if running is None or talk != present:
                    done += [(present, running.hexdigest())] if running else []
                    present, running = talk, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(line.as_py().encode())
            yield batch_of(done)
        if running:
            yield batch_of([(present, running.hexdigest())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        ids, digests = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, arrow_key), pa.array(digests, pa.string())], names=[conversation, "sha256"])

    arrow_key = to_arrow_type(turns.schema[conversation].dataType)
    return (turns.repartition(conversation).sortWithinPartitions(conversation, place)
            .select(conversation, F.concat(role, F.lit(":"), text).alias("line"))
            .mapInArrow(digest, f"{conversation} {key}, sha256 string"))
