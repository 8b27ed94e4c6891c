"""All chat turns in these tests are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from functools import cache

import pytest

from daybeam.llm import conversations, queries
from daybeam.llm.conversations import repair_conversations, summarise_repairs
from daybeam.llm.edit_lattice import EditCosts, min_cost_edits
from tests.llm.corpora import with_conflicting_columns

VALID_ROLES_PATTERN = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def enumerate_edit_scripts(shape: str, costs: EditCosts, insertions: int):
    """Yield (cost, audit, role initials) for every edit script within the insertion limit."""
    options = [
        (shape, insertions - 1, costs.insert, "I", role) for role in "ua" if insertions
    ]
    if not shape:
        yield 0, "", ""
    else:
        rest = (shape[1:], insertions)
        penalty = costs.truncated * shape[0].isupper()
        options.append((*rest, costs.delete, "D", ""))
        if shape[0] != "x":
            options.append((*rest, penalty, "K", shape[0].lower()))
            options += [(*rest, costs.rerole + penalty, "R", role) for role in "ua"]
    for remaining, insertions_left, edit_cost, op_code, role in options:
        for cost, audit, roles in enumerate_edit_scripts(
            remaining, costs, insertions_left
        ):
            yield edit_cost + cost, op_code + audit, role + roles


def compute_reference_summary(rows: list[tuple]) -> tuple:
    """Summarise one conversation's (turn, role, text) rows by recursively searching all edits."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    defects = []
    for index, (_, role, text) in enumerate(rows):
        if not (stripped := text.strip(" \t\n\v\f\r")):
            defects.append("blank")
        elif (role, text) in [row[1:] for row in rows[:index]]:
            defects.append("duplicate")
        else:
            defects.append(None if stripped[-1] in ".!?" else "truncated")

    @cache
    def find_best_repair(index: int, prev_role: str, inserted: int) -> tuple:
        options = [(0, "", ())] if index == len(rows) and prev_role in "^a" else []
        edits = [
            (0, 3, "I", role, "") for role in ("user", "assistant") if inserted < 2
        ]
        if index < len(rows):
            cost, audit, lines = find_best_repair(index + 1, prev_role, 0)
            options.append((cost + 4, "D" + audit, lines))
        if index < len(rows) and defects[index] in (None, "truncated"):
            (_, original_role, text), penalty = rows[index], 3 * bool(defects[index])
            edits.append((1, penalty, "K", original_role, text))
            edits += [
                (1, 3 + penalty, "R", role, text) for role in ("user", "assistant")
            ]
        for consumed, edit_cost, op_code, role, text in edits:
            if prev_role + role[:1] in ("^s", "^u", "su", "ua", "au"):
                cost, audit, lines = find_best_repair(
                    index + consumed, role[0], 0 if consumed else inserted + 1
                )
                options.append(
                    (edit_cost + cost, op_code + audit, (f"{role}:{text}", *lines))
                )
        return min(options, default=(10**9, "", ()))

    cost, audit, lines = find_best_repair(0, "^", 0)
    turns = {turn for turn, _, _ in rows if turn is not None}
    transitions = [
        prev_row[1][:1] + next_row[1][:1]
        for prev_row, next_row in itertools.pairwise(rows)
    ]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(transition not in ("su", "ua", "au") for transition in transitions),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def compute_reference_summaries(rows: list[tuple]) -> list[tuple]:
    conv_ids = sorted({row[0] for row in rows} - {None})
    return [
        (
            conv_id,
            *compute_reference_summary([row[1:] for row in rows if row[0] == conv_id]),
        )
        for conv_id in conv_ids
    ]


def make_malformed_turns() -> list[tuple]:
    rng = random.Random(2)
    rows = [(None, 0, "user", "Nobody's.")]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    edge_case_texts = [
        None,
        "",
        " \t\r\n",
        "Again.",
        "cut off",
        "Fine?  \n",
        "…",
        "\xa0",
        "long " * 9999,
    ]
    for conv_id in range(120):
        num_turns = 150 if conv_id == 7 else rng.randint(1, 12)
        for index in range(num_turns):
            turn = rng.choice([index] * 6 + [None, index - 1, 3 * index])
            text = (
                rng.choice(edge_case_texts) if rng.random() < 0.4 else f"Line {index}!"
            )
            row = conv_id, turn if conv_id % 10 else None, rng.choice(roles), text
            rows += [row] * rng.choice([1] * 9 + [2])
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(2, 2, 2, 0), EditCosts(5, 3, 1, 1)]
)
def test_min_cost_edits_matches_exhaustive_search(costs):
    shapes = [
        shape
        for size in range(3)
        for shape in itertools.product("suaoxSUAO", repeat=size)
    ]
    for shape in map("".join, [*shapes, *itertools.product("suax", repeat=3)]):
        scripts = enumerate_edit_scripts(shape, costs, insertions=3)
        valid_scripts = [
            (cost, audit)
            for cost, audit, roles in scripts
            if VALID_ROLES_PATTERN.fullmatch(roles)
        ]
        assert min_cost_edits(shape, costs) == min(valid_scripts), shape


@pytest.mark.parametrize("part_rows", [512, 7, 1])
def test_repairs_match_reference_for_any_part_size(spark, monkeypatch, part_rows):
    monkeypatch.setattr(conversations, "PART_ROWS", part_rows)
    rows = make_malformed_turns()
    repaired_df = repair_conversations(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert sorted(
        summarise_repairs(repaired_df).collect()
    ) == compute_reference_summaries(rows)
    max_part_size = max(
        len(row.audit.replace("I", "")) for row in repaired_df.select("audit").collect()
    )
    assert max_part_size <= part_rows


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello!"),
        (1, 5, "user", "And the weath"),
    ]
    [row] = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (
        2,
        0,
        1,
        1,
        3,
    )
    assert (row.cost, row.audit) == (11, "KKDRD")
    assert row.messages == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", "Hello!"),
    ]


def test_report_matches_reference(spark, tiny_dir):
    rows = list(
        map(tuple, spark.read.parquet(f"{tiny_dir}/conversations.parquet").collect())
    )
    assert sorted(
        queries.conversation_repairs(spark, tiny_dir).collect()
    ) == compute_reference_summaries(rows)


def test_empty_input_returns_no_rows(spark):
    assert summarise_repairs(
        repair_conversations(spark.createDataFrame([], SCHEMA))
    ).isEmpty()


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="must cost something"):
        EditCosts(insert=0)
