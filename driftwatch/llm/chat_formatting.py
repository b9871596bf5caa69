"""Minimum-cost role repair and chat template rendering for training conversations."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.role_repair import (
    ASSISTANT,
    ALLOWED_TRANSITIONS,
    START,
    STATES,
    SYSTEM,
    USER,
    TurnEdit,
    RepairCosts,
    find_min_cost_path,
)
from driftwatch.llm.tasks import Batches, arrow_schema, sanitized_text
from driftwatch.llm.text import ROW_OVERHEAD_BYTES, SPANS_TYPE
from driftwatch.operators.lookup import Lookup
from driftwatch.operators.ordered import prefix_scan, with_sorted_blocks
from driftwatch.session import checkpoint

RESULT_SCHEMA = (
    f"conv_id long, part long, text string, assistant_spans {SPANS_TYPE}, roles array<string>,"
    " n_turns long, n_merged long, n_relabelled long, n_inserted long, repair_cost double"
)

# Role aliases used by public chat datasets.
ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "bot", "gpt", "model"),
}

_CONVERSATION_KEY = ["conv_id", "has_id"]
_TURN_SORT_COLUMNS = ["turn", "role_rank", "text"]
_ROLE_BY_RANK = (SYSTEM, USER, ASSISTANT, None)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `opening`, role, newline, text, `closing`, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def render(self, turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        """Return the text and character spans to train on: each assistant reply plus `closing`."""
        chunks, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{self.opening}{role}\n"
            body = self._defused(text) + self.closing
            if role == ASSISTANT and text:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            chunks.append(f"{header}{body}\n")
            offset += len(chunks[-1])
        return "".join(chunks), spans

    def _defused(self, text: str) -> str:
        """Escape template markers by inserting a space, so the text cannot inject a turn."""
        for marker in filter(None, (self.opening, self.closing)):
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


@dataclass(frozen=True)
class ChatFormat:
    """Formatter that repairs conversation roles and applies a chat template."""

    costs: RepairCosts = RepairCosts()
    template: ChatTemplate = ChatTemplate()
    end_with_assistant: bool = False
    part_bytes: int = 4 * 2**20

    def format(self, turns_df: DataFrame) -> DataFrame:
        """Format turns (`conv_id`, `turn`, `role`, `text`) into one row per conversation.

        Each row has the rendered `text`, its half-open `assistant_spans`, the repaired `roles`,
        counts of input turns and of each edit type, and the `repair_cost`. No text is dropped:
        merged turns are joined by a blank line.

        Input rows are deduplicated. Turns sort by number (nulls first), then by role (system, user,
        assistant, unknown) and text. Null text is treated as empty, a role that is null or not in
        `ROLE_ALIASES` is inferred, and all turns with a null `conv_id` form one conversation.

        A conversation larger than `part_bytes` is split across tasks but still repaired as a whole.
        It yields one row per `part`, and a turn merged across a part boundary stays in two pieces.
        """
        normalized_df = turns_df.select(
            F.coalesce(F.col("conv_id").cast("long"), F.lit(0)).alias("conv_id"),
            F.col("conv_id").isNotNull().alias("has_id"),
            "turn",
            _role_rank().alias("role_rank"),
            sanitized_text().alias("text"),
        ).withColumn("size", F.octet_length("text") + ROW_OVERHEAD_BYTES)
        sizes_df = normalized_df.groupBy(*_CONVERSATION_KEY).agg(
            F.sum("size").alias("size")
        )
        large_keys_df = checkpoint(
            sizes_df.filter(F.col("size") > self.part_bytes).drop("size")
        )
        if large_keys_df.isEmpty():
            return self._rendered(_collect_as_single_part(normalized_df))
        lookup = Lookup.of_stored(large_keys_df)
        row_id = F.xxhash64(*_TURN_SORT_COLUMNS)
        small_df, large_df = (
            lookup.join(normalized_df, _CONVERSATION_KEY, how, row_id)
            for how in ("anti", "semi")
        )
        return self._rendered(
            _collect_as_single_part(small_df).unionByName(self._in_parts(large_df))
        )

    def _in_parts(self, turns_df: DataFrame) -> DataFrame:
        """Split large conversations into parts and assign each part its entry and exit states.

        Each part yields a state-to-state cost matrix. The minimum-cost path through these matrices
        determines the states at the part boundaries.
        """
        blocks = with_sorted_blocks(
            turns_df.distinct(), [*_CONVERSATION_KEY, *_TURN_SORT_COLUMNS]
        )
        cumulative_df = prefix_scan(
            blocks, _CONVERSATION_KEY, _TURN_SORT_COLUMNS, sums=["size"]
        )
        part_index = F.floor((F.col("running_size") - F.col("size")) / self.part_bytes)
        parts_df = checkpoint(
            _collect_turns(cumulative_df.withColumn("part", part_index))
        )
        edits_by_rank = self._choices()

        def compute_cost_matrix(ranks: list[int]) -> list[list[float]]:
            steps = [edits_by_rank[rank] for rank in ranks]
            return [
                [find_min_cost_path(steps, src, {dst: 0})[0] for dst in STATES]
                for src in STATES
            ]

        @F.arrow_udf("array<array<double>>")
        def cost_matrix_udf(ranks_by_part: pa.Array) -> pa.Array:
            return pa.array(
                [compute_cost_matrix(ranks.as_py()) for ranks in ranks_by_part]
            )

        costs_df = parts_df.select(
            *_CONVERSATION_KEY,
            "part",
            cost_matrix_udf("turns.role_rank").alias("costs"),
        )
        schema = "conv_id long, has_id boolean, part long, entry string, exit string"
        states_df = costs_df.groupBy(*_CONVERSATION_KEY).applyInArrow(
            lambda group: self._states(group), schema
        )
        return parts_df.join(states_df, [*_CONVERSATION_KEY, "part"])

    def _states(self, parts: pa.Table) -> pa.Table:
        """Return each part's entry and exit states in a conversation's minimum-cost repair."""
        sorted_parts = parts.sort_by("part")
        steps = [
            {
                state: [*map(TurnEdit, row, STATES)]
                for state, row in zip(STATES, matrix, strict=True)
            }
            for matrix in sorted_parts["costs"].to_pylist()
        ]
        _, path = find_min_cost_path(steps, START, self._closing_costs())
        states = pa.array([START, *(edit.role for edit in path[:-1]), None])
        keys = sorted_parts.drop_columns("costs")
        return keys.append_column("entry", states[:-1]).append_column(
            "exit", states[1:]
        )

    def _choices(self) -> list[dict[str, list[TurnEdit]]]:
        """Return the candidate edits, indexed by input role rank and then by state."""
        return [
            {s: list(self.costs.edits(s, role)) for s in STATES}
            for role in _ROLE_BY_RANK
        ]

    def _closing_turns(self, state: str) -> Iterator[str]:
        while self.end_with_assistant and state != ASSISTANT:
            state = ALLOWED_TRANSITIONS[state][0]
            yield state

    def _closing_costs(self) -> dict[str, float]:
        return {
            s: math.fsum(self.costs.insert for _ in self._closing_turns(s))
            for s in STATES
        }

    def _rendered(self, parts_df: DataFrame) -> DataFrame:
        edits_by_rank = self._choices()
        schema = arrow_schema(RESULT_SCHEMA)

        def render_batches(batches: Batches) -> Batches:
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_BATCH):
                    parts = batch[start : start + _ROWS_PER_BATCH].to_pylist()
                    rows = [self._repaired(part, edits_by_rank) for part in parts]
                    yield pa.RecordBatch.from_pylist(rows, schema)

        return parts_df.mapInArrow(render_batches, RESULT_SCHEMA)

    def _repaired(
        self, part: dict, edits_by_rank: list[dict[str, list[TurnEdit]]]
    ) -> dict:
        input_turns = part["turns"]
        is_last = part["exit"] is None
        exit_costs = self._closing_costs() if is_last else {part["exit"]: 0.0}
        steps = [edits_by_rank[turn["role_rank"]] for turn in input_turns]
        cost, edits = find_min_cost_path(steps, part["entry"], exit_costs)
        turns, n_relabelled = [], 0
        for turn, edit in zip(input_turns, edits, strict=True):
            if edit.inserted:
                turns.append((edit.inserted, []))
            if not (edit.merged and turns):
                turns.append((edit.role, []))
            turns[-1][1].append(turn["text"])
            n_relabelled += edit.role != _ROLE_BY_RANK[turn["role_rank"]]
        if is_last:
            turns += [(role, []) for role in self._closing_turns(edits[-1].role)]
        text, spans = self.template.render(
            [(r, "\n\n".join(filter(None, t))) for r, t in turns]
        )
        return {
            "conv_id": part["conv_id"] if part["has_id"] else None,
            "part": part["part"],
            "text": text,
            "assistant_spans": spans,
            "roles": [role for role, _ in turns],
            "n_turns": len(input_turns),
            "n_merged": sum(edit.merged for edit in edits),
            "n_relabelled": n_relabelled,
            "n_inserted": sum(not texts for _, texts in turns),
            "repair_cost": cost,
        }


def _role_rank() -> Column:
    role_name = F.lower(F.trim(F.col("role").cast("string")))
    rank_exprs = (
        F.when(role_name.isin(*ROLE_ALIASES[role]), _ROLE_BY_RANK.index(role))
        for role in ROLE_ALIASES
    )
    return F.coalesce(*rank_exprs, F.lit(_ROLE_BY_RANK.index(None)))


def _collect_turns(turns_df: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_set(F.struct(*_TURN_SORT_COLUMNS)))
    return turns_df.groupBy(*_CONVERSATION_KEY, "part").agg(sorted_turns.alias("turns"))


def _collect_as_single_part(turns_df: DataFrame) -> DataFrame:
    parts_df = _collect_turns(turns_df.withColumn("part", F.lit(0).cast("long")))
    return parts_df.withColumns(
        {"entry": F.lit(START), "exit": F.lit(None).cast("string")}
    )
