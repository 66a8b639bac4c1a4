"""SimHash fingerprints match a reference, and groups match a brute-force all-pairs comparison."""

import re
from itertools import combinations_with_replacement
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from orderloom.llm import simhash, tables
from orderloom.llm.pigeonring import Ring, find_spanning_edges
from tests.llm.support import (
    make_edge_case_texts,
    make_documents_df,
    make_edge_case_documents_df,
    get_executed_plan,
    make_random_prose,
)
from tests.support import LARGE_DATA_SETTINGS, assert_rows, configured, make_df


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the minimum index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = min_labels
    return labels


def near_duplicate_matrix(fingerprints: list[int], max_distance: int = 4) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def reference_groups(docs_df) -> list[tuple]:
    ids, texts = zip(*docs_df.select("doc_id", "text").collect())
    fingerprints = list(map(plain_fingerprint, texts))
    labels = reference_components(near_duplicate_matrix(fingerprints))
    min_ids = {}
    for doc_id, label in sorted(
        pair for pair in zip(ids, labels) if pair[0] is not None
    ):
        min_ids.setdefault(label, doc_id)
    return [
        (doc_id, f"{fp:016x}", min_ids.get(label))
        for doc_id, fp, label in zip(ids, fingerprints, labels)
    ]


def test_fingerprints_match_reference():
    texts = [
        "É A",
        "a b c d",
        "a b c d e",
        "x" * 70_000 + " a " + " " * 70_000 + "b c d",
    ]
    for text in [
        *texts,
        *make_edge_case_texts(),
        make_random_prose(0, 30_000),
        "a " * 70_000,
    ]:
        assert simhash.simhash(text.encode(), 4) == plain_fingerprint(text)


@pytest.mark.parametrize(
    "ring", [Ring(4), Ring(4, 1), Ring(3, 2), Ring(6, 2), Ring(0, 1)]
)
def test_every_bit_flip_distribution_has_matching_key_and_viable_chain(ring):
    for segments in combinations_with_replacement(range(ring.size), ring.max_distance):
        bits = (
            64 * segment // ring.size + offset
            for offset, segment in enumerate(segments)
        )
        difference = np.array([sum(1 << bit for bit in bits)], np.uint64)
        assert any(
            not difference[0] & ring.mask(start, steps)
            and ring.viable(difference, np.array([start]), ring.chains()).size
            for start in range(ring.size)
            for steps in ring.key_steps()
        )


def test_chains_prune_nearly_all_random_key_collisions():
    ring = Ring(4)
    differences = np.random.default_rng(0).integers(2**64, size=10_000, dtype=np.uint64)
    differences &= ~ring.mask(0, (0, 1, 2))
    assert len(ring.viable(differences, np.zeros(10_000, int), ring.chains())) < 10


@pytest.mark.parametrize(
    ("distance", "block_rows", "max_blocks"),
    [(4, 512, None), (4, 40, None), (4, 2, 1), (3, 2, 1)],
)
def test_spanning_edges_preserve_connected_components(
    spark, distance, block_rows, max_blocks
):
    rng = Random(0)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    random_walk = [2**64 - 1]
    for _ in range(600):
        random_walk.append(
            flip_random_bits(random_walk[-1], distance + rng.choice([0, 0, 1]))
        )
    fingerprints = sorted(
        {*random_walk, *(flip_random_bits(0, rng.randint(0, 5)) for _ in range(900))}
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000}):
        fingerprints_df = make_df(spark, zip(signed), "fingerprint long")
        edges = (
            find_spanning_edges(fingerprints_df, Ring(distance), block_rows, max_blocks)
            .distinct()
            .collect()
        )
    index = {value: i for i, value in enumerate(signed)}
    adjacency = np.eye(len(fingerprints), dtype=bool)
    for a, b in edges:
        adjacency[index[a], index[b]] = adjacency[index[b], index[a]] = True
    assert np.array_equal(
        reference_components(adjacency),
        reference_components(near_duplicate_matrix(fingerprints, distance)),
    )


def test_groups_match_reference_on_sample_documents(spark, sample_dir):
    expected = reference_groups(tables.read_documents(spark, sample_dir))
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    assert_rows(simhash.document_groups(spark, sample_dir), expected)


def test_grouping_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents_df(spark)
    with configured(spark, LARGE_DATA_SETTINGS):
        assert_rows(simhash.near_duplicate_groups(docs_df), reference_groups(docs_df))
    assert_rows(simhash.near_duplicate_groups(docs_df.limit(0)), [])


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    long_text = make_random_prose(9, 3000)
    duplicates = [
        (None, long_text),
        (21, long_text.upper()),
        (20, long_text + " more"),
        *[(22, long_text)] * 50,
    ]
    docs_df = make_edge_case_documents_df(spark).unionByName(
        make_documents_df(spark, duplicates), allowMissingColumns=True
    )
    with configured(spark, LARGE_DATA_SETTINGS):
        deduplicated_df = simhash.drop_near_duplicates(docs_df)
        # Expect one shuffle for the texts and two for the keys of the retained rows.
        assert get_executed_plan(deduplicated_df).count("Exchange") == 3
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id"), zip([1, 4, 4, None, -7, 8, 20]))
