"""Tests for benchmark decontamination against brute-force containment of all item-document pairs."""

import random
import re
from collections import Counter

import pytest

from driftwatch.llm.decontamination import ContainmentConfig
from tests.llm.corpus import (
    create_documents_df,
    ascii_lower,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    (id_, generate_text(-id_, num_words))
    for id_, num_words in enumerate([5, 6, 9, 14, 20, 37, 60, 400], 1)
]
BENCHMARK_ITEMS += [
    (20, BENCHMARK_ITEMS[4][1]),
    BENCHMARK_ITEMS[5],
    (None, BENCHMARK_ITEMS[6][1]),
    (21, None),
    (22, ""),
    (23, "one"),
]


def get_shingles(text, length):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", ascii_lower(text))
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def get_longest_shingles(item):
    return next(
        filter(None, (get_shingles(item, length) for length in range(5, 0, -1))), set()
    )


def expected_contamination(text):
    doc_shingles = set().union(*(get_shingles(text, length) for length in range(1, 6)))
    item_shingles = [(id_, get_longest_shingles(item)) for id_, item in BENCHMARK_ITEMS]
    containments = {
        (id_, len(shingles & doc_shingles) / len(shingles))
        for id_, shingles in item_shingles
        if shingles
    }
    return tuple(
        sorted(
            (leak for leak in containments if leak[1] >= 0.8),
            key=lambda leak: leak[0] or 0,
        )
    )


def make_contaminated_documents():
    """Build documents with items intact, truncated to various lengths, or split into distant halves."""
    rng, texts = random.Random(0), []
    for _, item in BENCHMARK_ITEMS[:8]:
        words, half = item.split(), len(item.split()) // 2
        texts += [item, item.encode().upper().decode().replace(" ", ",\n")]
        texts.append(
            " ".join([*words[half:], generate_text(half, 3_000), *words[: half + 2]])
        )
        for length in range(len(words) * 6 // 10, len(words) + 1, len(words) // 50 + 1):
            texts.append(
                " ".join(
                    [generate_text(length, rng.randrange(300)), *words[:length], "end"]
                )
            )
    return [*enumerate(texts), *make_edge_case_documents()]


@pytest.mark.parametrize(
    "index_bytes", [2**27, 12_000], ids=["one block", "several blocks"]
)
def test_matches_brute_force(spark, index_bytes):
    docs = make_contaminated_documents()
    items_df = create_documents_df(spark, BENCHMARK_ITEMS).toDF("item_id", "text")
    input_df = with_clashing_columns(
        create_documents_df(spark, docs), "leaks", "digest"
    )
    rows = (
        ContainmentConfig(index_bytes=index_bytes)
        .find_leaks(input_df, items_df)
        .collect()
    )
    expected = Counter((id_, expected_contamination(text)) for id_, text in docs)
    assert (
        Counter((row.doc_id, tuple(map(tuple, row.leaks))) for row in rows) == expected
    )
    assert 50 < sum(bool(row.leaks) for row in rows) < len(docs) - 40


def test_items_shorter_than_a_shingle_require_full_match(spark):
    # The items and documents are synthetic.
    items = list(
        enumerate(["Zorp", "red fox", "Red, fox!", "a b c", "we ran far off", "?!"])
    )
    expected = {
        "zorp": [0],
        "then the RED\nfox met a red fox and zorp": [0, 1, 2],
        "a b c. We ran far off": [3, 4],
        "zorps bred fox a c b we ran too far off": [],
        "ends in red": [],
        "fox begins": [],
        "?!": [],
        None: [],
    }
    docs_df = create_documents_df(spark, enumerate(expected), partitions=1)
    rows = (
        ContainmentConfig()
        .find_leaks(docs_df, create_documents_df(spark, items).toDF("item_id", "text"))
        .collect()
    )
    assert {row.text: [leak.item_id for leak in row.leaks] for row in rows} == expected
    assert {leak.containment for row in rows for leak in row.leaks} == {1}


def test_no_items_or_no_documents(spark):
    items_df = create_documents_df(spark, BENCHMARK_ITEMS).toDF("item_id", "text")
    docs_df = create_documents_df(spark, BENCHMARK_ITEMS[:2])
    result_df = ContainmentConfig().find_leaks(docs_df, items_df.limit(0))
    assert [row.leaks for row in result_df.collect()] == [[], []]
    assert (
        ContainmentConfig()
        .find_leaks(create_documents_df(spark, []), items_df)
        .collect()
        == []
    )


def test_lower_threshold_or_miss_rate_requires_more_hash_functions():
    default_count = ContainmentConfig().functions_needed(16, 32)
    assert ContainmentConfig(threshold=0.5).functions_needed(16, 32) > default_count
    assert ContainmentConfig(miss_rate=1e-3).functions_needed(16, 32) < default_count
