"""Tests for removing repeated word windows, checked against brute-force window counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from driftwatch.llm.arrays import mix64
from driftwatch.llm.blocks import TaskSizes
from driftwatch.llm.count_min import SKETCH_SCHEMA, CountMinSketch
from driftwatch.llm.substring_dedup import remove_repeated_windows
from driftwatch.llm.tasks import arrow_schema
from tests.llm.corpus import (
    TINY_SIZES,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    positions_to_spans,
    with_clashing_columns,
    split_words,
)


def brute_force_dedup(docs, size):
    tokenized_docs = [(id_, tuple(split_words(text))) for id_, text in docs]
    counts = Counter(
        w[i : i + size] for _, w in tokenized_docs for i in range(len(w) - size + 1)
    )
    for id_, words in tokenized_docs:
        starts = (
            i for i in range(len(words) - size + 1) if counts[words[i : i + size]] > 1
        )
        removed_positions = {
            start + offset for start in starts for offset in range(size)
        }
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield id_, len(words), len(removed_positions), tuple(
            positions_to_spans(removed_positions)
        ), kept_text


@pytest.mark.parametrize(
    ("size", "counters", "sizes"),
    [
        (35, 4, TaskSizes()),
        (35, 4, TINY_SIZES),
        (35, 0.01, TINY_SIZES),
        (2, 4, TINY_SIZES),
    ],
    ids=["defaults", "many shards", "saturated sketch", "short windows"],
)
def test_matches_brute_force(spark, size, counters, sizes):
    passage = generate_text(0, 60).split()
    docs = [
        (n, f"{generate_text(n, 40)} {' '.join(passage[: n % 45])} {n}")
        for n in range(1, 150)
    ]
    docs += [
        (200, f"{generate_text(200, 35)}\nthen {generate_text(200, 35)}"),
        (201, f"{generate_text(201, 34)} " * 2),
    ]
    docs += make_edge_case_documents()
    input_df = with_clashing_columns(create_documents_df(spark, docs), "n_words")
    result_df = remove_repeated_windows(
        input_df, size, counters_per_window=counters, sizes=sizes
    )
    assert Counter(
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            tuple(map(tuple, r.removed_spans)),
            r.kept_text,
        )
        for r in result_df.collect()
    ) == Counter(brute_force_dedup(docs, size))


@pytest.mark.parametrize("docs", [[], [(1, None)]], ids=["no documents", "no words"])
def test_empty_input_or_null_text(spark, docs):
    rows = remove_repeated_windows(create_documents_df(spark, docs)).collect()
    assert [(row.n_words, row.kept_text) for row in rows] == [(0, "")] * len(docs)


def test_merged_sketch_has_no_false_negatives_and_few_false_positives(spark):
    keys = {0: np.arange(50_000), 1: np.arange(49_000, 100_000)}
    sketch = CountMinSketch.sized_for(spark, 101_000, TaskSizes())
    partial_sketches = [
        sketch.sketch(block, mix64(block_keys), block_keys)
        for block, block_keys in keys.items()
    ]
    sketch_table = pa.Table.from_batches(partial_sketches).cast(
        arrow_schema(SKETCH_SCHEMA)
    )
    merged_table = (
        sketch.merge(spark.createDataFrame(sketch_table))
        .filter("addressee = 0")
        .toArrow()
    )
    is_repeated = sketch.repeated(
        mix64(keys[0]), keys[0], *merged_table.combine_chunks().to_batches()
    )
    assert is_repeated[49_000:].all() and is_repeated[:49_000].mean() < 0.005
