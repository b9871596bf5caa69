"""Tests for SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from driftwatch.llm.components import connected_components
from driftwatch.llm.hamming_links import find_hamming_edges
from driftwatch.llm.pigeonhole import (
    SearchPlan,
    allocate_thresholds,
    group_correlated_bits,
    choose_partition_count,
)
from driftwatch.llm.simhash import SimHashConfig
from driftwatch.operators import lookup
from tests.llm.corpus import (
    create_documents_df,
    ascii_lower,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    split_words,
)


def expected_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def find_pairs_within_distance(values, distance):
    pairs = itertools.combinations(values, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]


@pytest.fixture(scope="module")
def corpus():
    """Return the documents and the expected (ID, fingerprint, component) for each."""
    near_duplicates = [
        (100 + n, generate_text(1, 900) + f" {generate_text(n, n)}") for n in range(25)
    ]
    docs = [
        *near_duplicates,
        *[(id_, generate_text(2, 30)) for id_ in range(40, 80)],
        *make_edge_case_documents(),
    ]
    docs += [
        (3, generate_text(3, 30)),
        (4, generate_text(3, 30).encode().upper().decode()),
        (5, "ONE"),
    ]
    fingerprints = [expected_fingerprint(text) for _, text in docs]
    components = expected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 2)
    )
    doc_fingerprints = [
        (id_, fingerprint)
        for (id_, _), fingerprint in zip(docs, fingerprints, strict=True)
    ]
    return docs, [
        (
            id_,
            fingerprint,
            min(
                (
                    i
                    for i, fp in doc_fingerprints
                    if fp in components[fingerprint] and i is not None
                ),
                default=None,
            ),
        )
        for id_, fingerprint in doc_fingerprints
    ]


def test_groups_match_brute_force(spark, corpus):
    docs, expected = corpus
    groups_df = SimHashConfig().groups(
        with_clashing_columns(create_documents_df(spark, docs), "fingerprint")
    )
    assert Counter(
        (r[0], r[1] % 2**64, r[2]) for r in groups_df.collect()
    ) == Counter(expected)
    assert (
        len({fingerprint for _, fingerprint, component in expected if component == 100})
        > 2
    )


def test_deduplication_keeps_one_row_per_group_with_broadcast_disabled(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    docs, expected = corpus
    input_df = with_clashing_columns(
        create_documents_df(spark, docs), "stays", "text_hash"
    )
    deduplicated_df = SimHashConfig().drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    fingerprints = {fingerprint for _, fingerprint, _ in expected}
    components = expected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    actual = Counter(
        (min(components[expected_fingerprint(row.text)]), row.doc_id)
        for row in deduplicated_df.collect()
    )
    assert actual == Counter(
        {
            (min(components[fingerprint]), min_doc_id)
            for _, fingerprint, min_doc_id in expected
        }
    )


def test_empty_input(spark):
    assert SimHashConfig().groups(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("distance", "partitions", "crowded"),
    [(2, 3, 1_024), (2, 2, 100), (3, 4, 150), (0, 1, 1_024)],
)
def test_components_match_brute_force_on_skewed_fingerprints(
    spark, distance, partitions, crowded
):
    rng = random.Random(distance)
    values = {rng.getrandbits(22) << 20 for _ in range(300)}
    values |= {rng.getrandbits(64) for _ in range(200)}
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.add(rng.choice(sorted(values)) ^ flip_mask)
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": signed})
    ).repartition(2)
    plan = SearchPlan.fitted_to(fingerprints_df, distance, partitions)
    edges = find_hamming_edges(fingerprints_df, plan, crowded).collect()
    assert expected_components(signed, edges) == expected_components(
        signed, find_pairs_within_distance(signed, distance)
    )
    assert (
        plan.thresholds(np.array(signed)).sum(axis=0) == distance - partitions + 1
    ).all()


def test_thresholds_skip_partition_with_constant_bits():
    partitions = [list(range(22)), list(range(22, 43)), list(range(43, 64))]
    histograms = np.full((6, 2**11), 1e6 / 2**11)
    histograms[:2] = 1e6 * (np.arange(2**11) == 0)
    first, *others = SearchPlan(2, partitions, histograms).thresholds(
        np.zeros(1, np.uint64)
    )[:, 0]
    assert first == -1 and sorted(others) == [0, 1]


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((4, 5, 30)).cumsum(axis=1)
    thresholds, totals = allocate_thresholds(costs)

    def compute_cost(allocation, query):
        return sum(
            costs[partition, t, query]
            for partition, t in enumerate(allocation)
            if t >= 0
        )

    valid_allocations = [
        allocation
        for allocation in itertools.product(range(-1, 5), repeat=4)
        if sum(allocation) == 1
    ]
    for query in range(30):
        min_cost = pytest.approx(
            min(compute_cost(allocation, query) for allocation in valid_allocations)
        )
        assert (
            compute_cost(thresholds[:, query], query) == min_cost
            and totals[query] == min_cost
        )


def test_correlated_bits_share_a_partition():
    bit_groups = np.arange(64) % 4
    partitions = group_correlated_bits((bit_groups[:, None] == bit_groups) * 0.9, 4)
    assert [len(set(bit_groups[bits])) for bits in partitions] == [1] * 4


def test_larger_corpus_uses_wider_partitions():
    assert (choose_partition_count(1e6, 2), choose_partition_count(3e10, 2)) == (3, 2)


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *itertools.pairwise(nodes[:200]),
        *((nodes[200], leaf) for leaf in nodes[201:]),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    directed_edges = [(max(edge), min(edge)) for edge in edges]
    edges_df = session.createDataFrame(directed_edges, "node long, root long")
    expected = {
        node: min(component)
        for node, component in expected_components(nodes, edges).items()
    }
    actual = sorted(map(tuple, connected_components(edges_df).collect()))
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
