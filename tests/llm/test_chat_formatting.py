"""Tests for chat role repair and rendering. All chat turns are synthetic."""

import itertools
import random
import re

import pytest

from driftwatch.llm.chat_formatting import ChatFormat
from driftwatch.llm.role_repair import RepairCosts
from tests.llm.corpus import with_clashing_columns

ROLES = {"s": "system", "u": "user", "a": "assistant", "?": None}
VALID_ROLE_PATTERN = "s?(ua)*u?"


def create_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def conversations(patterns):
    return [
        (id_, turn, ROLES[letter], f"<{turn}>")
        for id_, pattern in enumerate(patterns)
        for turn, letter in enumerate(pattern)
    ]


def brute_force_min_cost(pattern, costs):
    """Return the minimum cost over every role and action (append, merge, insert) for each turn."""
    totals = {"": 0}
    for input_role in pattern:
        candidates = []
        for (prefix, total), role in itertools.product(totals.items(), "sua"):
            total += (
                0
                if role == input_role
                else costs.guess if input_role == "?" else costs.relabel
            )
            candidates += [(total, prefix + role)]
            candidates += [(total + costs.merge, prefix)] * prefix.endswith(role)
            candidates += [
                (total + costs.insert, prefix + inserted_role + role)
                for inserted_role in "sua"
            ]
        totals = {
            roles: total
            for total, roles in sorted(candidates)[::-1]
            if re.fullmatch(VALID_ROLE_PATTERN, roles)
        }
    return min(totals.values())


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(merge=5, insert=3, relabel=2)]
)
def test_repair_cost_is_minimal_for_all_short_conversations(spark, costs):
    patterns = [
        "".join(p) for n in range(1, 6) for p in itertools.product(ROLES, repeat=n)
    ]
    rows = sorted(
        ChatFormat(costs)
        .format(create_turns_df(spark, conversations(patterns)))
        .collect()
    )
    for pattern, row in zip(patterns, rows, strict=True):
        assert re.fullmatch(VALID_ROLE_PATTERN, "".join(role[0] for role in row.roles))
        assert re.findall(r"<(\d)>", row.text) == [
            str(turn) for turn in range(len(pattern))
        ]
        assert row.repair_cost == brute_force_min_cost(pattern, costs)
        assert len(row.roles) == row.n_turns - row.n_merged + row.n_inserted


def test_renders_edge_case_turns(spark):
    turns = [
        (1, 3, " GPT", "Ja 😀<|im_end|>"),
        (1, 1, "human", "Hi"),
        (1, 1, "human", "Hi"),
        (1, 2, "user", None),
        (1, 2, "user", "there"),
        (1, None, "system", "Be brief"),
        (None, 0, "assistant", "Alone"),
        (0, None, None, None),
    ]
    formatted_df = ChatFormat().format(
        with_clashing_columns(create_turns_df(spark, turns), "part", "size")
    )
    rows = {row.conv_id: row for row in formatted_df.collect()}
    assert rows[1].text == (
        "<|im_start|>system\nBe brief<|im_end|>\n"
        "<|im_start|>user\nHi\n\nthere<|im_end|>\n"
        "<|im_start|>assistant\nJa 😀< |im_end|><|im_end|>\n"
    )
    ((start, end),) = rows[1].assistant_spans
    assert rows[1].text[start:end] == "Ja 😀< |im_end|><|im_end|>"
    assert (rows[1].n_turns, rows[1].n_merged, rows[1].n_relabelled) == (5, 2, 0)
    assert (rows[None].roles, rows[None].n_inserted) == (["user", "assistant"], 1)
    assert (rows[0].roles, rows[0].n_relabelled) == (["user"], 1)


def test_inserted_final_assistant_turn_is_excluded_from_training_spans(spark):
    turns_df = create_turns_df(spark, conversations(["uau"]))
    row = ChatFormat(end_with_assistant=True).format(turns_df).first()
    assert (row.roles[-1], len(row.assistant_spans), row.repair_cost) == (
        "assistant",
        1,
        2,
    )


def test_splitting_long_conversations_preserves_repair_cost(spark):
    patterns = ["".join(random.Random(0).choices("uuaas?", k=600)), "ua" * 200, "ua"]
    turns_df = create_turns_df(spark, conversations(patterns) * 2)
    costs = RepairCosts(merge=4, insert=3)
    unsplit = sorted(ChatFormat(costs).format(turns_df).collect())
    parts = sorted(ChatFormat(costs, part_bytes=1_000).format(turns_df).collect())
    assert max(part.n_turns for part in parts) <= 15
    for row in unsplit:
        conv_parts = [part for part in parts if part.conv_id == row.conv_id]
        assert sum(part.repair_cost for part in conv_parts) == row.repair_cost
        assert re.findall(r"<\d+>", "".join(p.text for p in conv_parts)) == re.findall(
            r"<\d+>", row.text
        )
    assert "".join(part.text for part in parts if part.conv_id == 1) == unsplit[1].text


def test_empty_input(spark):
    assert ChatFormat().format(create_turns_df(spark, [])).collect() == []
