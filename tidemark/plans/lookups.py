"""Lookup jobs behind assistant-style applications, run for whole tables at once.

Entitlements (which add-on options each holder has and may still add), resolution of
logged tool calls (parse the JSON arguments, check them against the tool's spec, answer
from lookup tables) and validation of returned two-level categories against the allowed
taxonomy. Each is joins and aggregates over tables, never a per-row service call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def entitlements(holders: DataFrame, plan_options: DataFrame, held: DataFrame) -> DataFrame:
    """Per holder (holder_id, plan): sorted held options and sorted options of the plan not yet held.

    ``plan_options`` is the bridge (plan, option); ``held`` is (holder_id, option). Options
    held outside the plan still count as held.
    """
    offered = holders.join(plan_options, "plan").select("holder_id", "option")
    owned = held.select("holder_id", "option").distinct()
    available = offered.join(owned, ["holder_id", "option"], "left_anti").groupBy("holder_id").agg(
        F.array_sort(F.collect_set("option")).alias("available"))
    have = owned.groupBy("holder_id").agg(F.array_sort(F.collect_set("option")).alias("held"))
    empty = F.array().cast("array<string>")
    return holders.select("holder_id", "plan").join(have, "holder_id", "left").join(available, "holder_id", "left") \
        .select("holder_id", "plan", F.coalesce("held", empty).alias("held"),
                F.coalesce("available", empty).alias("available"))


def resolve_tool_calls(calls: DataFrame, specs: DataFrame, answers: DataFrame) -> DataFrame:
    """Validate and answer logged tool calls.

    ``calls``: (call_id, name, arguments JSON text). ``specs``: (name, field, required bool,
    allowed array<string> or NULL). ``answers``: (name, key, answer) where key is the value
    of the tool's key field. A call is valid when its tool exists, its arguments are a JSON
    object, every required field is present and every field with allowed values uses one.
    One row per call: call_id, name, valid, error (first problem found, NULL when valid),
    answer (NULL unless valid and found).
    """
    parsed = calls.select("call_id", "name", F.from_json("arguments", "map<string,string>").alias("args"),
                          F.json_object_keys("arguments").isNotNull().alias("is_object"))

    def problem(spec: Column) -> Column:
        value = F.element_at("args", spec["field"])
        return (F.when(spec["field"].isNull(), F.lit("unknown tool"))
                .when(~F.col("is_object"), F.lit("arguments are not a JSON object"))
                .when(spec["required"] & value.isNull(), F.concat(F.lit("missing "), spec["field"]))
                .when(spec["allowed"].isNotNull() & value.isNotNull() & ~F.array_contains(spec["allowed"], value),
                      F.concat(F.lit("bad value for "), spec["field"])))

    # There are few tools, so every task has their specs and a call stays one row. Calls are dealt out before repeated ones
    # are merged, so that no task sorts a whole input file.
    tools = specs.groupBy("name").agg(F.collect_list(F.struct("field", "required", "allowed")).alias("fields"))
    error = F.when(F.col("fields").isNull(), F.lit("unknown tool")).otherwise(F.array_min(F.transform("fields", problem)))
    checked = parsed.join(F.broadcast(tools), "name", "left").select(
        "call_id", "name", error.alias("error"), F.element_at("args", "key").alias("key"))
    keyed = checked.repartition("call_id", "name").groupBy("call_id", "name").agg(
        F.min("error").alias("error"), F.first("key").alias("key"))
    # Calls without a key have no answer; in the join they would all meet in one task.
    has_key = F.col("name").isNotNull() & F.col("key").isNotNull()
    out = keyed.where(has_key).join(answers, ["name", "key"], "left").unionByName(
        keyed.where(~has_key).withColumn("answer", F.lit(None).cast(answers.schema["answer"].dataType)), allowMissingColumns=True)
    return out.select("call_id", "name", F.col("error").isNull().alias("valid"), "error",
                      F.when(F.col("error").isNull(), F.col("answer")).alias("answer"))


def validate_categories(pairs: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Check returned (primary, secondary) pairs against the allowed taxonomy.

    ``taxonomy`` is (primary, secondary); matching trims and ignores case. One row per pair
    row: item_id, primary, secondary, status = valid, unknown_primary or wrong_secondary.
    """
    norm = taxonomy.select(F.lower(F.trim("primary")).alias("p"), F.lower(F.trim("secondary")).alias("s")).distinct()
    prim = norm.select("p").distinct().withColumn("__pk", F.lit(True))
    full = norm.withColumn("__ok", F.lit(True))
    x = pairs.withColumns({"p": F.lower(F.trim("primary")), "s": F.lower(F.trim("secondary"))})
    j = x.join(prim, "p", "left").join(full, ["p", "s"], "left")
    status = (F.when(F.col("__ok"), "valid").when(F.col("__pk"), "wrong_secondary").otherwise("unknown_primary"))
    return j.select("item_id", "primary", "secondary", status.alias("status"))


def allowed_categories(taxonomy: DataFrame) -> DataFrame:
    """The allowed list for a prompt: one row per primary with its sorted secondaries."""
    return taxonomy.groupBy("primary").agg(F.array_sort(F.collect_set("secondary")).alias("secondaries"))
