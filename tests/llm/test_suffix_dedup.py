"""Removing repeated passages, against looking at every string of every document."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from driftwatch.llm import suffix_buckets
from driftwatch.llm.anchors import AnchorSelector
from driftwatch.llm.blocks import TaskSizes
from driftwatch.llm.multikey_quicksort import multikey_quicksort
from driftwatch.llm.suffix_buckets import SuffixBuckets
from driftwatch.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpus import (
    TINY_SIZES,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    positions_to_spans,
    with_clashing_columns,
)


def brute_force_dedup(docs, min_length):
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    min_ranks = {}
    for rank, _, data in ranked_docs:
        for pos in range(len(data) - min_length + 1):
            min_ranks[data[pos : pos + min_length]] = min(
                rank, min_ranks.get(data[pos : pos + min_length], rank)
            )
    for rank, doc_id, data in ranked_docs:
        starts = (
            pos
            for pos in range(len(data) - min_length + 1)
            if min_ranks[data[pos : pos + min_length]] < rank
        )
        removed_positions = {
            pos + offset for pos in starts for offset in range(min_length)
        }
        kept_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        yield doc_id, len(data), len(removed_positions), tuple(
            positions_to_spans(removed_positions)
        ), kept_bytes


def collect_results(result_df):
    return Counter(
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            tuple(map(tuple, r.removed_spans)),
            bytes(r.kept_bytes),
        )
        for r in result_df.collect()
    )


def make_overlapping_documents():
    """Build a corpus where every third document shares a passage, plus excerpts of varying length."""
    rng = random.Random(1)
    passage = generate_text(0, 40)
    docs = [
        (doc_id, f"{generate_text(doc_id, 30)} {passage * (doc_id % 3 == 0)}{doc_id}")
        for doc_id in range(1, 150)
    ]
    for length in range(40, 100):
        source = rng.choice(docs)[1]
        start = rng.randrange(len(source) - length)
        docs.append(
            (
                rng.randrange(-50, 200),
                f"{generate_text(-length, 12)}{source[start:][:length]}|",
            )
        )
    return docs + make_edge_case_documents()


@pytest.mark.parametrize(
    "sizes", [TaskSizes(), TINY_SIZES], ids=["one bucket", "many buckets"]
)
def test_matches_brute_force(spark, sizes):
    docs = make_overlapping_documents()
    result_df = remove_repeated_passages(create_documents_df(spark, docs), sizes=sizes)
    assert collect_results(result_df) == Counter(brute_force_dedup(docs, 50))


@pytest.mark.parametrize("size", [1, 7, 19])
def test_matches_brute_force_on_binary_alphabet(spark, monkeypatch, size):
    monkeypatch.setattr(suffix_buckets, "MAX_RANGES", 3)
    rng = random.Random(size)
    docs = [
        (doc_id, "".join(rng.choices("a\0", [3, 1], k=rng.randrange(200))))
        for doc_id in range(60)
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, docs), size, sizes=TINY_SIZES
    )
    assert collect_results(result_df) == Counter(brute_force_dedup(docs, size))


def test_bucket_overflow_does_not_lose_data(spark, monkeypatch):
    monkeypatch.setattr(suffix_buckets, "SAMPLES_PER_RANGE", 0)
    docs = make_overlapping_documents()
    result_df = remove_repeated_passages(
        create_documents_df(spark, docs), sizes=TINY_SIZES
    )
    assert collect_results(result_df) == Counter(brute_force_dedup(docs, 50))


def test_preserves_character_boundaries_and_extra_columns(spark):
    # In UTF-8, é and ĩ share their last byte; è and é share their first.
    docs_df = create_documents_df(spark, [(1, f"é{'x' * 50}è"), (2, f"aĩ{'x' * 50}éb")])
    input_df = with_clashing_columns(docs_df, "N_Removed")
    result_df = remove_repeated_passages(input_df, whole_characters=True)
    row = result_df.filter("doc_id = 2").first()
    assert (bytes(row.kept_bytes), row.n_removed, row["a.b"]) == (b"ab", 54, "mine")
    assert result_df.columns[:-4] == input_df.columns[:-1]


def test_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_suffixes_equal_to_splitter_are_balanced_across_adjacent_buckets():
    selector = AnchorSelector(50)
    data = np.frombuffer(b"a" * 4_000, np.uint8)
    splitters = np.array([b"A", *[b"a" * selector.anchor_bytes] * 3, b"z"])
    suffixes = selector.suffixes(data, np.ones(len(data), bool))
    doc_ids = np.zeros(len(suffixes.places), np.int64)
    messages = SuffixBuckets(selector, splitters, 1, len(data)).letters(
        0, data, suffixes, doc_ids
    )
    assert messages["addressee"].to_pylist() == [1, 2, 3, 4]
    counts = (
        len(zstandard.decompress(positions)) // 4
        for positions in messages["places"].to_pylist()
    )
    assert all(800 < count < 1_200 for count in counts)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=3, max_size=3), max_size=60
    )
)
def test_multikey_quicksort_sorts_and_groups_equal_rows(triples):
    strings = np.repeat(np.array(triples, np.uint8).reshape(-1, 3), 7, axis=1)
    order, bounds = multikey_quicksort(strings)
    assert [triples[index] for index in order] == sorted(triples)
    assert np.diff(bounds).tolist() == [
        n for _, n in sorted(Counter(map(tuple, triples)).items())
    ]
