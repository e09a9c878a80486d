"""Linking tool calls to their results and writing them as canonical JSON.

Calls and results are joined by conversation and call id.  A call may use the
result of one earlier call, its parent; ``step`` is the length of that chain, so
ordering a conversation by ``step`` puts every call after the one it needs.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.batches import store

KEY = ["conv_id", "call_id"]


def same_call(a: str, b: str, id_b: str = "call_id") -> Column:
    return ((F.col(f"{a}.conv_id") == F.col(f"{b}.conv_id"))
            & (F.col(f"{a}.parent_id") == F.col(f"{b}.{id_b}")))


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): how many calls must run before each call.

    ``calls`` has one row per key, with ``parent_id`` null for a call that needs no
    other.  Each pass doubles the distance already followed, so a chain of n calls
    takes log2(n) passes.  A call whose parent is missing starts its own chain.  A
    call that depends on itself, directly or through others, gets a null step.
    """
    known = calls.select("conv_id", F.col("call_id").alias("parent_id"))
    roots = calls.select(*KEY, "parent_id").join(
        known.withColumn("found", F.lit(True)), ["conv_id", "parent_id"], "left")
    links = store(roots.select(*KEY, F.when(F.col("found"), F.col("parent_id")).alias("parent_id"),
                               F.when(F.col("found"), 1).otherwise(0).cast("long").alias("step")),
                  "call-links")
    open_before = None
    while True:
        still_open = links.where("parent_id is not null").count()
        if still_open in (0, open_before):
            return links.select(*KEY, F.when(F.col("parent_id").isNull(), F.col("step")).alias("step"))
        open_before = still_open
        done = links.where("parent_id is null")
        jumped = (links.where("parent_id is not null").alias("a")
                  .join(links.alias("b"), same_call("a", "b"))
                  .select("a.conv_id", "a.call_id", "b.parent_id",
                          (F.col("a.step") + F.col("b.step")).alias("step")))
        links = store(done.unionByName(jumped), "call-links")


def argument_problems(given: Column, fields: Column) -> Column:
    """What is wrong with a call's arguments, as a sorted array of short strings.

    ``given`` maps argument names to their JSON types; ``fields`` maps the tool's
    field names to ``struct<type, required>``, where type is string, integer, number,
    boolean, object or array.
    """
    accepted = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL.*|DOUBLE",
                "boolean": "BOOLEAN", "object": "OBJECT.*", "array": "ARRAY.*"}
    pattern = F.create_map(*[F.lit(x) for kv in accepted.items() for x in kv])
    missing = F.filter(F.map_keys(fields),
                       lambda k: fields[k]["required"] & ~F.map_contains_key(given, k))
    unknown = F.filter(F.map_keys(given), lambda k: ~F.map_contains_key(fields, k))
    wrong = F.filter(F.map_keys(given), lambda k: F.map_contains_key(fields, k)
                     & ~F.coalesce(F.call_function("rlike", given[k], F.concat(
                         F.lit("^("), pattern[fields[k]["type"]], F.lit(")$"))), F.lit(False)))
    label = lambda text: lambda k: F.concat(F.lit(text + " "), k)
    return (F.when(fields.isNull(), F.array(F.lit("unknown tool")))
            .when(given.isNull(), F.array(F.lit("arguments are not a JSON object")))
            .otherwise(F.array_sort(F.concat(F.transform(missing, label("missing")),
                                             F.transform(unknown, label("unknown")),
                                             F.transform(wrong, label("wrong type"))))))


def link_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call: its step, result turn, problems and canonical JSON record.

    ``calls``: conv_id, call_id, turn, tool, arguments (JSON text), parent_id.
    ``results``: conv_id, call_id, turn, content.  ``schemas``: tool, field, type,
    required.  Repeated rows of a key count once, by the earliest turn (ties: the
    smallest content); ``n_calls`` and ``n_results`` say how many there were.  Rows
    without a conversation or call id cannot be linked: calls keep a row with a null
    step and result, results of that kind are left out.  Keys in the JSON are sorted
    and no space is added, so equal records have equal text.
    """
    first = lambda *cols: F.min(F.struct(F.coalesce("turn", F.lit(2**62)).alias("at"), "turn", *cols))
    asked = (calls.where("conv_id is not null and call_id is not null").groupBy(*KEY)
             .agg(first("tool", "arguments", "parent_id").alias("c"), F.count("*").alias("n_calls"))
             .select(*KEY, "c.turn", "c.tool", "c.arguments", "c.parent_id", "n_calls"))
    asked = store(asked, "calls")
    answers = (results.groupBy(*KEY).agg(first("content").alias("r"), F.count("*").alias("n_results"))
               .select(*KEY, F.col("r.turn").alias("result_turn"), F.col("r.content").alias("content"),
                       "n_results"))
    loose = (calls.where("conv_id is null or call_id is null")
             .select(*KEY, "turn", "tool", "arguments", "parent_id", F.lit(1).cast("long").alias("n_calls"),
                     F.lit(None).cast("long").alias("step")))
    fields = (schemas.where("tool is not null and field is not null")
              .groupBy("tool", "field").agg(F.min(F.struct("type", F.coalesce("required", F.lit(False))
                                                            .alias("required"))).alias("spec"))
              .groupBy("tool").agg(F.map_from_entries(F.collect_list(F.struct("field", "spec"))).alias("fields")))
    variant = F.try_parse_json("arguments")
    given = F.transform_values(F.expr("try_cast(try_parse_json(arguments) as map<string,variant>)"),
                               lambda _, v: F.schema_of_variant(v))
    return (asked.join(call_steps(asked), KEY, "left").unionByName(loose)
            .join(answers, KEY, "left").join(fields, "tool", "left")
            .withColumn("problems", argument_problems(given, F.col("fields")))
            .withColumn("record", F.to_json(F.struct(
                variant.alias("arguments"), F.col("call_id").alias("id"),
                F.col("parent_id").alias("parent"), F.col("content").alias("result"), F.col("tool"))))
            .select(*KEY, "turn", "step", "tool", "result_turn", "n_calls",
                    F.coalesce("n_results", F.lit(0)).cast("long").alias("n_results"),
                    "problems", "record"))
