"""Tests for sequence packing: token IDs round-trip exactly and splits match the brute-force cost."""

import itertools
import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftwatch.llm.packing import PackingConfig, SplitPenalties, find_optimal_splits
from driftwatch.llm.token_ids import TokenEncoder
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)

BYTE_LEVEL, WORD_LEVEL = (
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
)
FRAGMENTS = [*"ab é1.,'\n\t \u0085 \x1c😀漢", " ", "  ", "'s", " the", "<|endoftext|>"]


def group_into_sequences(chunks):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == len(sequences[chunk.sequence_id])
        assert 0 < chunk.length == len(chunk.ids) // 4
        sequences[chunk.sequence_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    return list(sequences.values())


@pytest.mark.parametrize("capacity", [2048, 5])
def test_sequences_preserve_tokens_in_document_order_regardless_of_input_layout(
    spark, capacity
):
    docs = [
        (7 * id_ % 100, generate_text(id_, 5 * id_)) for id_ in range(100)
    ] + make_edge_case_documents()
    config = PackingConfig(capacity, run_bytes=120_000)
    tokenizer = Tokenizer.from_file(str(BYTE_LEVEL))
    input_df = with_clashing_columns(
        create_documents_df(spark, docs), "place", "place_bin", "offset"
    )
    chunks = config.pack(input_df, str(BYTE_LEVEL)).collect()
    chunks.sort(key=lambda chunk: (chunk.sequence_id, chunk.offset))
    docs.sort(key=lambda doc: (doc[0] is not None, doc[0], (doc[1] or "").encode()))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in docs
    ]

    sequences = group_into_sequences(chunks)
    assert list(itertools.chain(*sequences)) == list(itertools.chain(*ids))
    assert max(map(len, sequences)) <= capacity < 1.1 * np.mean([*map(len, sequences)])
    positions = [
        (c.doc_id, c.doc_tokens, c.start + i) for c in chunks for i in range(c.length)
    ]
    docs_with_lengths = zip(docs, map(len, ids), strict=True)
    assert positions == [
        (id_, count, i) for (id_, _), count in docs_with_lengths for i in range(count)
    ]
    assert (
        group_into_sequences(
            config.pack(create_documents_df(spark, docs, 1), str(BYTE_LEVEL)).collect()
        )
        == sequences
    )


def test_splits_at_sentence_boundaries_only_to_save_a_sequence(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b. c d."), (2, "e f. g h."), (3, "i j. k l.")]
    )

    def get_sequence_lengths(penalties):
        chunks = (
            PackingConfig(11, penalties=penalties)
            .pack(docs_df, str(BYTE_LEVEL))
            .collect()
        )
        return [len(sequence) for sequence in group_into_sequences(chunks)]

    assert get_sequence_lengths(SplitPenalties()) == [10, 11]
    assert get_sequence_lengths(SplitPenalties(between_sentences=12)) == [7, 7, 7]


@pytest.mark.parametrize("docs", [[], [(1, None)]], ids=["no documents", "no text"])
def test_empty_input_or_null_text(spark, docs):
    chunks = (
        PackingConfig()
        .pack(create_documents_df(spark, docs), str(BYTE_LEVEL))
        .collect()
    )
    assert group_into_sequences(chunks) == [[1]] * len(docs)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_splits_minimize_cost(segments):
    positions = np.cumsum([length for length, _ in segments])
    penalties = dict(zip(positions, (penalty for _, penalty in segments), strict=True))

    def compute_cost(splits):
        lengths = np.diff(splits)
        return (
            sum(10 - lengths) + sum(map(penalties.get, splits[1:]))
            if max(lengths) <= 10
            else np.inf
        )

    interior_splits = (
        c
        for n in range(len(positions))
        for c in itertools.combinations(positions[:-1], n)
    )
    actual = find_optimal_splits(positions, np.array(list(penalties.values())), 10)
    assert (actual[0], actual[-1]) == (0, positions[-1])
    assert compute_cost(actual) == min(
        compute_cost([0, *splits, positions[-1]]) for splits in interior_splits
    )


@pytest.mark.parametrize(
    "file", [BYTE_LEVEL, WORD_LEVEL], ids=["byte level", "word level"]
)
def test_encoder_matches_reference_tokenizer(file):
    encoder = TokenEncoder(file.read_text())
    tokenizer = Tokenizer.from_file(str(file))

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
        )
    )
    def check(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    check()
