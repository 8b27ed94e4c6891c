"""Detect structural faults in conversations and repair them at minimum edit cost.

Texts stay in the JVM: Python receives one symbol per row and returns the edits. Conversations with
more than PART_ROWS rows are split into parts. Each part is solved independently for all possible
entry and exit states, and only those transition costs are combined to find the minimum-cost path.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    isnull,
    lag,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
)

from daybeam.llm.corpus import integer_divide, sanitise_utf8
from daybeam.llm.edit_lattice import (
    MUST_DELETE,
    END,
    START,
    EditCosts,
    min_cost_path,
    min_cost_edits,
    part_transitions,
    apply_edits,
)
from daybeam.runtime import broadcast_if_small, materialise

CONV_ID, PART = "conv_id", "part"
PART_ROWS = 512
FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")
_WHITE_SPACE = " \t\n\v\f\r"
_VALID_ROLE_PAIR_PATTERN = "s(?=u)|u(?=a)|a(?=u)"
_EDITS_SCHEMA = "cost long, audit string, result array<struct<row: int, role: string>>"
_RESULT_TYPE = pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()}))


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Repair the conversations given as rows of conv_id, turn, role and text.

    Returns one row per conversation, or per `part` of a long one (indicated by `is_whole`), with
    the repaired `messages`, the `audit` trail of edits and the COUNTS. To combine parts,
    concatenate messages and audits in `part` order and sum the counts. Cost ties are broken by the
    lexicographically smallest audit.

    Each row is counted under its first matching fault: blank, duplicate (same role and text as an
    earlier row) or truncated (no terminal punctuation). Blank and duplicate rows are always
    deleted. `gaps` counts missing turn numbers, and `illegal` counts adjacent pairs whose roles do
    not alternate. Roles are identified by their first letter.

    Rows are ordered by turn (nulls first), role and text; repeated rows count as duplicates. A null
    role or text is treated as empty. Rows with a null conv_id and extra columns are ignored, texts
    of any length are read in full, and empty input produces empty output.
    """
    string_cols = (
        coalesce(sanitise_utf8(name), lit("")).alias(name) for name in ("role", "text")
    )
    rows = turns.select(CONV_ID, col("turn").cast("long"), *string_cols).dropna(
        subset=CONV_ID
    )
    row_counts = rows.groupBy(CONV_ID).count()
    long_ids = materialise(row_counts.filter(col("count") > PART_ROWS).select(CONV_ID))
    if not (long_count := long_ids.count()):
        return _repair_parts(_prepare_whole_conversations(rows), costs, is_whole=True)
    long_ids = broadcast_if_small(long_ids, long_count)
    unsplit = _repair_parts(
        _prepare_whole_conversations(rows.join(long_ids, CONV_ID, "anti")),
        costs,
        is_whole=True,
    )
    parts = _prepare_split_conversations(rows.join(long_ids, CONV_ID, "semi"), costs)
    return unsplit.unionByName(_repair_parts(parts, costs, is_whole=False))


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """Return each conversation's COUNTS, audit trail and the SHA-256 of its ``role:text`` lines.

    Long conversations are hashed incrementally, in part order.
    """
    lines = transform(
        "messages", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    digest = sha2(array_join(lines, "\n"), 256).alias("repaired_sha256")
    unsplit = repaired.filter("is_whole").select(CONV_ID, *COUNTS, "audit", digest)
    parts = repaired.filter("NOT is_whole").withColumn("messages", lines)
    parts = parts.repartition(CONV_ID).sortWithinPartitions(CONV_ID, PART)
    return unsplit.union(
        parts.mapInArrow(_summarise_parts, unsplit.schema.toNullable())
    )


def _prepare_whole_conversations(rows: DataFrame) -> DataFrame:
    is_duplicate = (
        row_number().over(Window.partitionBy(CONV_ID, "role", "text").orderBy("turn"))
        > 1
    )
    rows = rows.repartition(CONV_ID).withColumns(
        {"seen": is_duplicate, PART: lit(0).cast("long")}
    )
    lag_defaults = {"turn_before": lit(None).cast("long"), "role_before": lit("")}
    return _aggregate_turns(rows).withColumns(
        {"entry": lit(START), "exit": lit(END), **lag_defaults}
    )


def _prepare_split_conversations(rows: DataFrame, costs: EditCosts) -> DataFrame:
    # Range partitioning samples its keys, so use a text prefix to keep the sample small.
    partitioned = rows.repartitionByRange(
        CONV_ID, "turn", "role", left("text", lit(64))
    )
    ordered = partitioned.sortWithinPartitions(CONV_ID, "turn", "role", "text")
    # Materialise now, since range boundaries and generated ids could change on recomputation.
    rows = materialise(ordered.withColumn("place", monotonically_increasing_id()))
    first_seen = rows.groupBy(CONV_ID, "role", sha2("text", 256)).agg(
        F.min("place").alias("first")
    )
    rows = rows.join(first_seen.select("first"), col("place") == col("first"), "left")
    parts = rows.withColumns(
        {"seen": isnull("first"), PART: integer_divide(col("place"), PART_ROWS)}
    )
    parts = materialise(_aggregate_turns(parts))

    @arrow_udf("array<array<long>>")
    def compute_transitions(shapes: pa.Array, is_last_flags: pa.Array) -> pa.Array:
        inputs = zip(shapes.to_pylist(), is_last_flags.to_pylist())
        transitions = [
            part_transitions(shape, costs, is_last) for shape, is_last in inputs
        ]
        return pa.array(transitions, pa.list_(pa.list_(pa.int64())))

    part_window = Window.partitionBy(CONV_ID).orderBy(PART)
    boundaries = parts.select(
        CONV_ID,
        PART,
        "shape",
        lead(PART).over(part_window).isNull().alias("is_last"),
        lag(array_max("rows.turn")).over(part_window).alias("turn_before"),
        lag(right("roles", lit(1)), default="").over(part_window).alias("role_before"),
    ).repartition(CONV_ID, PART)
    boundaries = boundaries.withColumn(
        "ways", compute_transitions("shape", "is_last")
    ).drop("shape", "is_last")
    schema = boundaries.drop("ways").schema.add("entry", "long").add("exit", "long")
    return parts.join(
        boundaries.groupBy(CONV_ID).applyInArrow(_choose_boundary_states, schema),
        [CONV_ID, PART],
    )


def _choose_boundary_states(seams: pa.Table) -> pa.Table:
    seams = seams.sort_by(PART)
    entries, exits = map(pa.array, zip(*min_cost_path(seams["ways"].to_pylist())))
    return (
        seams.drop_columns("ways")
        .append_column("entry", entries)
        .append_column("exit", exits)
    )


def _aggregate_turns(rows: DataFrame) -> DataFrame:
    """Collect each part's rows in order, flag their faults and derive `roles` and `shape`."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = when(last_char == "", "blank").when(col("seen"), "duplicate")
    fault = fault.when(~last_char.isin(".", "!", "?"), "truncated")
    role_initial = left("role", lit(1))
    role_initial = when(role_initial.isin("s", "u", "a"), role_initial).otherwise("o")
    rows = rows.withColumns({"fault": fault, "initial": role_initial})

    symbol = when(isnull("fault"), col("initial"))
    symbol = symbol.when(col("fault") == "truncated", upper("initial")).otherwise(
        MUST_DELETE
    )
    row = struct(
        "turn", "role", "text", "seen", "fault", "initial", symbol.alias("symbol")
    )
    parts = rows.groupBy(CONV_ID, PART).agg(sort_array(collect_list(row)).alias("rows"))
    sequences = {
        "roles": array_join("rows.initial", ""),
        "shape": array_join("rows.symbol", ""),
    }
    return parts.withColumns(sequences)


def _repair_parts(parts: DataFrame, costs: EditCosts, is_whole: bool) -> DataFrame:
    @arrow_udf(_EDITS_SCHEMA)
    def find_edits(shapes: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        @cache
        def solve_part(shape: str, entry_state: int, exit_state: int) -> tuple:
            cost, audit = min_cost_edits(shape, costs, entry_state, exit_state)
            return cost, audit, apply_edits(shape, audit, entry_state)

        edits = map(
            solve_part, shapes.to_pylist(), entries.to_pylist(), exits.to_pylist()
        )
        edits_type = pa.struct(
            {"cost": pa.int64(), "audit": pa.string(), "result": _RESULT_TYPE}
        )
        return pa.array(list(edits), edits_type)

    def build_message(turn: Column) -> Column:
        row = get("rows", turn["row"])
        role = coalesce(turn["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    turn_nums = array_distinct(
        array_compact(array_append("rows.turn", col("turn_before")))
    )
    roles = concat("role_before", "roles")
    faults = array_compact("rows.fault")
    counts = {
        "gaps": zeroifnull(
            array_max(turn_nums) - array_min(turn_nums) + 1 - size(turn_nums)
        ),
        **{fault: size(faults) - size(array_remove(faults, fault)) for fault in FAULTS},
        "illegal": length(roles)
        - 1
        - regexp_count(roles, lit(_VALID_ROLE_PAIR_PATTERN)),
        "cost": col("edits.cost"),
    }
    return parts.withColumn("edits", find_edits("shape", "entry", "exit")).select(
        CONV_ID,
        PART,
        lit(is_whole).alias("is_whole"),
        *(count.cast("long").alias(name) for name, count in counts.items()),
        "edits.audit",
        transform("edits.result", build_message).alias("messages"),
    )


def _summarise_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_parts() -> Iterator[tuple[pa.Scalar, dict]]:
        for batch in batches:
            yield from zip(batch[CONV_ID], batch.to_pylist())

    for conv_id, conv_parts in groupby(iter_parts(), itemgetter(0)):
        totals = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = ""
        for _, part in conv_parts:
            totals.update({name: part[name] for name in COUNTS})
            audits.append(part["audit"])
            for line in part["messages"]:
                digest.update((separator + line).encode())
                separator = "\n"
        summary = {
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([{CONV_ID: conv_id, **summary}])
