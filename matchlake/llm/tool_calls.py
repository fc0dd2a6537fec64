"""Put conversations with tool calls in order, check them and write them as canonical JSON.

A call and its result carry the same identifier; a call can also name an
earlier call whose result it uses. Logs may hold them in any order. The output
keeps the order of turns except that a result follows its call and a call
follows the results it uses. It has a row for each message, so a conversation of
any length never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.spread import saved, small_side, total_before

#: Argument type -> what Spark calls a JSON value of that type.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": r"BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN",
         "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID"}
#: Turns of a conversation that are numbered together.
STRETCH = 1024


def _sought(key: str, row: Column) -> Column:
    """``key`` to join on; nulls, which find nothing, become distinct texts so that they don't all meet in one task."""
    return F.coalesce(F.col(key), F.concat(F.lit("~"), row.cast("string")))


def call_order(calls: DataFrame) -> DataFrame:
    """For each call: ``anchor``, the turn it can follow, ``done``, the one its result can, ``depth`` and ``looped``.

    ``calls`` has ``key``, ``uses`` (the key of a call, or null), ``turn`` and
    ``ready``, the turn of its result. Each pass doubles how many calls every
    call looks back, so chains of any length take few passes. Calls that use
    each other in a circle never end; they are marked and keep their own turn.
    """
    known = calls.select(F.col("key").alias("sought"), F.col("key").alias("found"))
    state = saved(calls.withColumn("sought", _sought("uses", F.xxhash64("key"))).join(known, "sought", "left")
                  .select("key", F.col("found").alias("uses"), "ready", F.col("found").isNotNull().cast("int").alias("depth")))
    left, before = state.where("uses is not null").count(), -1
    while left not in (0, before):
        above = state.select(F.col("key").alias("sought"), F.col("uses").alias("next"), F.col("ready").alias("above"),
                             F.col("depth").alias("more"))
        state = saved(state.withColumn("sought", _sought("uses", F.xxhash64("key"))).join(above, "sought", "left").select(
            "key", F.col("next").alias("uses"), F.greatest("ready", "above").alias("ready"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")))
        left, before = state.where("uses is not null").count(), left
    ends = state.select("key", F.col("ready").alias("done"), F.when(F.col("uses").isNull(), F.col("depth")).alias("depth"))
    above = ends.select(F.col("key").alias("sought"), F.when(F.col("depth").isNotNull(), F.col("done")).alias("from"))
    return (calls.join(ends, "key").withColumn("sought", _sought("uses", F.xxhash64("key"))).join(above, "sought", "left")
            .select("key", F.greatest("turn", "from").alias("anchor"),
                    F.when(F.col("depth").isNotNull(), F.col("done")).otherwise(F.col("ready")).alias("done"),
                    F.coalesce("depth", F.lit(0)).alias("depth"), F.col("depth").isNull().alias("looped")))


def argument_problems(arguments: Column, schema: Column) -> Column:
    """What is wrong with a call's arguments; ``schema`` maps each argument to its ``type`` and whether it is ``required``."""
    given = F.from_json(arguments, "map<string,variant>")
    pattern = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    unknown = F.transform(F.array_except(F.map_keys(given), F.map_keys(schema)), lambda a: F.concat(F.lit("unknown argument "), a))
    missing = F.transform(F.filter(F.map_entries(schema), lambda e: e["value"]["required"] & ~F.map_contains_key(given, e["key"])),
                          lambda e: F.concat(F.lit("missing argument "), e["key"]))
    wrong = F.transform(F.filter(F.map_entries(given), lambda e: ~F.coalesce(F.rlike(
        F.schema_of_variant(e["value"]), F.concat(F.lit("^("), pattern[schema[e["key"]]["type"]], F.lit(")$"))), F.lit(True))),
        lambda e: F.concat(F.lit("wrong type of argument "), e["key"]))
    return (F.when(schema.isNull(), F.array(F.lit("unknown tool")))
            .when(F.try_parse_json(arguments).isNull() | given.isNull(), F.array(F.lit("arguments are no JSON object")))
            .otherwise(F.array_sort(F.concat(unknown, missing, wrong))))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Order, check and serialise messages.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``,
    ``tool``, ``arguments`` (JSON text) and ``uses`` (a call's id). A row with a
    tool is a call; another row with a call id is its result. ``tools`` has a row for
    each argument: ``tool``, ``argument``, ``type`` and ``required``; a tool
    without arguments has one row with a null argument.

    Returns ``conv_id``, ``position`` (from 0), ``turn``, ``problems`` (array of
    text, empty if all is well) and ``message``, JSON without spaces and with
    sorted names; arguments that are no JSON stay as text. Every row of ``messages`` is returned, repeated ones too;
    where ids repeat, the first call counts. Null turns come first, and messages without a
    conversation form one.
    """
    def key(of: str) -> Column:
        return F.when(F.col(of).isNotNull(), F.concat_ws("/", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), of))

    rows = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments", key("call_id").alias("key"),
                           key("uses").alias("uses"), F.coalesce("turn", F.lit(-1)).cast("long").alias("at"))
    calls = (rows.where("tool is not null and key is not null").groupBy("key")
             .agg(F.min(F.struct("at", "arguments", "uses")).alias("first")))
    results = rows.where("tool is null and key is not null").groupBy("key").agg(F.min("at").alias("result_at"))
    linked = saved(calls.join(results, "key", "left").select(
        "key", "first", "result_at", F.col("first.uses").alias("uses"), F.col("first.at").alias("turn"),
        F.greatest("first.at", "result_at").alias("ready")))
    order = call_order(linked.select("key", "uses", "turn", "ready"))
    linked = saved(linked.select("key", "first", "result_at").join(order, "key")).withColumnRenamed("key", "sought")

    arguments = F.map_from_entries(F.filter(F.collect_list(F.struct("argument", F.struct("type", "required"))),
                                            lambda e: e["argument"].isNotNull())).alias("schema")
    known = small_side(tools.where("tool is not null").dropDuplicates(["tool", "argument"]).groupBy("tool").agg(arguments))
    is_call, is_result = F.col("tool").isNotNull(), F.col("tool").isNull() & F.col("key").isNotNull()
    first = F.col("first").eqNullSafe(F.struct("at", "arguments", "uses"))
    problems = F.array_compact(F.concat(
        F.when(is_call, argument_problems(F.col("arguments"), F.col("schema"))).otherwise(F.array().cast("array<string>")),
        F.array(F.when(is_call & F.col("key").isNull(), "call without id"),
                F.when(is_call & F.col("key").isNotNull() & ~first, "repeated call id"),
                F.when(is_call & F.col("key").isNotNull() & F.col("result_at").isNull(), "no result"),
                F.when(is_call & F.col("looped"), "circular use of results"),
                F.when(is_result & F.col("first").isNull(), "result without call"))))
    given = F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant"))
    message = F.to_json(F.struct(given.alias("arguments"), "call_id", F.col("text").alias("content"),
                                 "role", F.col("tool").alias("tool")))
    ready = F.when(is_result, F.greatest("at", "done")).otherwise(F.greatest("at", "anchor"))
    sought = _sought("key", F.xxhash64("conv_id", "turn", "text"))
    placed = (rows.withColumn("sought", sought).join(linked, "sought", "left").join(known, "tool", "left")
              .select("conv_id", "turn", problems.alias("problems"), message.alias("message"), ready.alias("ready"),
                      F.coalesce("depth", F.lit(0)).alias("depth"), is_result.alias("late"), "at", F.lit(1).alias("one"),
                      F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("_conversation"),
                      F.floor(ready / STRETCH).alias("_stretch")))
    order = [F.col(c) for c in ("ready", "depth", "late", "at", "message")]
    return (total_before(placed, "_conversation", "_stretch", order, "one", "position")
            .select("conv_id", "position", "turn", "problems", "message"))
