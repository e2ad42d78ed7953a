"""Repair conversations at minimum edit cost into an optional system turn followed by complete user/assistant pairs.

Spark sorts the turns, detects faults and applies the edits. :mod:`rolebook.llm.audits` selects the edits from a
two-character encoding of each turn. Long conversations are never collected into one row: they are split into parts,
each part reports a cost per entry and exit state, and a tree reduction over those costs selects each part's path.
"""

from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    left,
    lit,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rolebook.functions.frames import file_row_position
from rolebook.llm import audits
from rolebook.llm.audits import EditCosts
from rolebook.llm.columns import make_arrow_udf, apply_per_row
from rolebook.operators.ordered import OrderedGroups, previous_non_null, sum_before
from rolebook.operators.skew import skew_join
from rolebook.workspace import materialize

FAULT_TYPES = ("gaps", "blank", "duplicate", "truncated", "illegal")

_ROLE_NAMES = {audits.USER: "user", audits.ASSISTANT: "assistant"}
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_TURN_ORDER = ("turn", "role", "text")
_STEPS_SCHEMA = "array<struct<was: int, role: string>>"
_PATHS_SCHEMA = f"array<struct<entry: string, exit: string, cost: long, audit: string, steps: {_STEPS_SCHEMA}>>"
_CHAINS_SCHEMA = (
    "array<struct<entry: string, exit: string, cost: long, choices: array<int>>>"
)


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    part_turns: int = 1024,
    fan_in: int = 1024,
) -> DataFrame:
    """Return fault counts and the minimum-cost repair for each conversation in ``turns`` (conv_id, turn, role, text).

    Each turn is counted under its first matching fault: ``blank`` (null or only ASCII whitespace), ``duplicate`` (same
    role and text as an earlier turn) or ``truncated`` (not ending in . ! ?). Blank and duplicate turns must be deleted.
    ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between adjacent turns. Roles
    are compared by their first letter, and a null role matches none. The repair consists of a ``cost``, an ``audit``
    and the resulting ``turns`` (role, text), which may be empty.

    A conversation with more than ``part_turns`` turns is split into ``parts`` rows, numbered by ``part`` from 0.
    Summing their counts and costs and concatenating their audits and turns gives the unsplit result. A task combines at
    most ``fan_in`` parts of a conversation at once, regardless of its length; this does not affect the result.

    Turns are ordered by number, role and text, nulls first, so a repeated row counts as a duplicate. Rows with a null
    id form one conversation. Texts are never truncated, other columns are ignored, and empty input produces empty
    output.
    """
    if part_turns < 1 or fan_in < 2:
        raise ValueError(
            "a part needs at least one turn, and at least two parts must be weighed at once"
        )
    turns = turns.select(struct("conv_id").alias("conversation"), *_TURN_ORDER)
    part_counts = turns.groupBy("conversation").agg(
        F.ceil(count("*") / part_turns).alias("parts")
    )
    long_df = materialize(part_counts.where("parts > 1"), "long_conversations")
    if long_df.isEmpty():
        return _apply_repairs(_solve_short_conversations(turns, costs))
    short_df = _solve_short_conversations(
        skew_join(turns, long_df, ["conversation"], "left_anti"), costs
    )
    parts = _split_long_conversations(
        skew_join(turns, long_df, ["conversation"]), costs, part_turns
    )
    return _apply_repairs(short_df).union(
        _apply_repairs(
            _select_best_paths(parts, long_df.agg(F.max("parts")).first()[0], fan_in)
        )
    )


def _solve_short_conversations(turns: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the best ``route`` for each short conversation. Both windows and the aggregation share one shuffle."""
    prev_turn = lag(struct("turn", "role")).over(
        Window.partitionBy("conversation").orderBy(*_TURN_ORDER)
    )
    is_duplicate = (
        row_number().over(
            Window.partitionBy("conversation", "role", "text").orderBy("turn")
        )
        > 1
    )
    # Tied rows are identical, so it does not matter that the two windows may order them differently.
    annotated = turns.repartition("conversation").withColumns(
        {"before": prev_turn, "is_repeat": is_duplicate}
    )
    aggregated = _aggregate_turns(annotated, "conversation").selectExpr(
        "*", "0L AS part", "1L AS parts"
    )
    return aggregated.withColumn("route", _candidate_paths(costs)[0])


def _split_long_conversations(
    turns: DataFrame, costs: EditCosts, part_turns: int
) -> DataFrame:
    """Split long conversations into parts and compute each part's candidate repair paths as ``routes``."""
    turns = materialize(turns, "long_turns").withColumn("copy", file_row_position())
    indexed = OrderedGroups(turns, ["conversation"], [*_TURN_ORDER, "copy"]).scan(
        turns,
        place=sum_before(lit(1)),
        before=previous_non_null(struct("turn", "role")),
    )
    dedup_key = struct("role", sha2("text", 256)).alias("wording")
    indexed = materialize(indexed.drop("copy").select("*", dedup_key), "placed_turns")
    first_occurrences = indexed.groupBy("conversation", "wording").agg(
        F.min("place").alias("first")
    )
    annotated = skew_join(
        indexed, first_occurrences, ["conversation", "wording"]
    ).selectExpr("*", "place > first AS is_repeat", f"place DIV {part_turns} AS part")
    return _aggregate_turns(annotated, "conversation", "parts", "part").withColumn(
        "routes", _candidate_paths(costs)
    )


def _select_best_paths(parts: DataFrame, max_parts: int, fan_in: int) -> DataFrame:
    """Select the ``route`` from each part's ``routes`` that belongs to the best repair of the whole conversation.

    Recursively merges every ``fan_in`` adjacent parts into one part at the next level. At the root, each conversation
    is a single part and takes its first minimum-cost path. That choice is then propagated back down level by level.
    """
    parts = materialize(parts, "conversation_parts")
    if max_parts == 1:
        return parts.withColumn(
            "route",
            expr(
                "routes[int(array_position(routes.cost, array_min(routes.cost))) - 1]"
            ),
        )

    def merge_paths(summaries: list[dict]) -> list[audits.PathChain]:
        paths = [
            [tuple(path.values()) for path in summary["ways"]] for summary in summaries
        ]
        return [
            chain
            for entry in sorted({path[0] for path in paths[0]})
            for chain in audits.find_best_chains(paths, entry)
        ]

    summary = expr(
        "struct(part, transform(routes, route -> struct(route.entry, route.exit, route.cost)) AS ways)"
    )
    grouped = parts.groupBy("conversation", expr(f"part DIV {fan_in} AS stretch"))
    summaries = grouped.agg(sort_array(collect_list(summary))).toDF(
        "conversation", "part", "outlines"
    )
    merged = summaries.select(
        "conversation",
        "part",
        apply_per_row(merge_paths, _CHAINS_SCHEMA, col("outlines")).alias("routes"),
    )
    parent_choices = _select_best_paths(
        merged, ceil(max_parts / fan_in), fan_in
    ).selectExpr("*", "posexplode(route.choices)")
    choices = parent_choices.selectExpr(
        "conversation", f"part * {fan_in} + pos AS part", "col AS choice"
    )
    return (
        parts.join(choices, ["conversation", "part"])
        .withColumn("route", expr("routes[choice]"))
        .drop("choice")
    )


def _aggregate_turns(annotated: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys``, count each fault type, and collect the sorted ``turns``, each with its ``condition``."""
    last_char = right(rtrim(coalesce("text", lit("")), lit(_WHITE_SPACE)), lit(1))
    role_pair = expr("left(before.role, 1) || left(role, 1)")
    fault = (
        when(col("ending") == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~col("ending").isin(*_SENTENCE_ENDS), "truncated")
    )
    condition = when(isnull("fault"), audits.SOUND).when(
        col("fault") == "truncated", audits.TRUNCATED
    )
    turn = struct(
        *_TURN_ORDER,
        "is_repeat",
        condition.otherwise(audits.UNUSABLE).alias("condition"),
    )
    return (
        annotated.withColumn("ending", last_char)
        .withColumn("fault", fault)
        .groupBy(*keys)
        .agg(
            expr("sum(greatest(bigint(turn) - before.turn - 1, 0)) AS gaps"),
            *(
                count_if(col("fault") == name).alias(name)
                for name in ("blank", "duplicate", "truncated")
            ),
            count_if(
                isnotnull("before")
                & ~role_pair.isin(*_VALID_ROLE_PAIRS).eqNullSafe(True)
            ).alias("illegal"),
            sort_array(collect_list(turn)).alias("turns"),
        )
    )


def _candidate_paths(costs: EditCosts) -> Column:
    """Return the candidate repair paths through a part's turns for every possible entry state."""
    spark_type = DataType.fromDDL(_PATHS_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    def solve(encoded_part: str) -> list[tuple]:
        is_first = encoded_part[0] == "1"
        is_last = encoded_part[1] == "1"
        turns = encoded_part[2:]
        return [
            (
                *path,
                [
                    (source_index, _ROLE_NAMES.get(role_code))
                    for source_index, role_code in audits.replay(turns, path)
                ],
            )
            for entry in ([audits.START] if is_first else audits.DUE)
            for path in audits.routes(turns, entry, is_last, costs)
        ]

    def solve_distinct(encoded_parts: pa.Array) -> pa.Array:
        dict_array = pc.dictionary_encode(encoded_parts)
        return pa.array(map(solve, dict_array.dictionary.to_pylist()), arrow_type).take(
            dict_array.indices
        )

    def encode_turn(turn: Column) -> Column:
        role_code = left(turn["role"], lit(1))
        return concat(
            when(role_code.isin(audits.SYSTEM, *_ROLE_NAMES), role_code).otherwise("?"),
            turn["condition"],
        )

    boundary_flags = (
        expr(predicate).cast("int") for predicate in ("part = 0", "part = parts - 1")
    )
    return make_arrow_udf(solve_distinct, spark_type)(
        concat_ws("", *boundary_flags, transform("turns", encode_turn))
    )


def _apply_repairs(solved: DataFrame) -> DataFrame:
    def apply_step(step: Column) -> Column:
        turn = get("turns", step["was"])
        role = coalesce(step["role"], turn["role"])
        text = coalesce(turn["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    turns = transform("route.steps", apply_step).alias("turns")
    return solved.select(
        "conversation.conv_id",
        "part",
        "parts",
        *FAULT_TYPES,
        "route.cost",
        "route.audit",
        turns,
    )
