"""Anchors match a closed-syncmer reference implementation and align shared passages."""

import re

import pytest
from xxhash import xxh64_intdigest

from orderloom.llm import syncmers
from tests.llm.support import (
    make_edge_case_texts,
    make_documents_df,
    make_edge_case_documents_df,
    get_executed_plan,
    make_random_prose,
)
from tests.support import assert_rows, make_df


def reference_hash(tokens: list[str]) -> int:
    digest = 42
    for token in tokens:
        digest = xxh64_intdigest(token.encode(), digest)
    return digest % 2**32


def reference_anchors(text: str, k: int, s: int, token_pattern: str) -> list[int]:
    tokens = re.findall(token_pattern, text, re.ASCII)
    anchors = []
    # Flip the sign bit so that hashes compare as signed integers.
    smer_hashes = [
        reference_hash(tokens[i : i + s]) ^ 2**31 for i in range(len(tokens) - s + 1)
    ]
    for i in range(len(tokens) - k + 1):
        window = smer_hashes[i : i + k - s + 1]
        if window.index(min(window)) in (0, k - s):
            anchors.append(i << 32 | reference_hash(tokens[i : i + k]))
    return anchors or [reference_hash(tokens)] * bool(tokens)


@pytest.mark.parametrize(
    "options",
    [(5, 2, syncmers.WORDS), (2, 1, syncmers.WORDS), (16, 5, syncmers.CHARACTERS)],
)
def test_anchors_match_reference(spark, options):
    texts = [
        *make_edge_case_texts(100),
        *(make_random_prose(n, n) for n in range(12)),
        "a b " * 50,
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    anchors_df = docs_df.select("doc_id", syncmers.anchors("text", *options))
    assert_rows(
        anchors_df,
        [
            (doc_id, reference_anchors(text, *options))
            for doc_id, text in enumerate(texts)
        ],
    )


@pytest.mark.parametrize(("k", "s"), [(16, 5), (2, 1), (3, 1)])
def test_chunking_does_not_drop_or_duplicate_anchors(spark, k, s):
    # Synthetic text, truncated at every offset around the chunk boundaries.
    unicode_text = make_random_prose(1).translate(str.maketrans("abcd", "é梦😀\n"))
    texts = [
        None,
        *make_edge_case_texts(100),
        *(unicode_text[:length] for length in range(330)),
    ]
    rows = [
        (text, pair_id, other)
        for pair_id, (text, other) in enumerate(zip(texts, reversed(texts)))
    ]
    expected = {
        text: reference_anchors(text or "", k, s, syncmers.CHARACTERS) for text in texts
    }
    pairs_df = make_df(spark, rows, "a string, id long, b string")
    anchors_df = syncmers.character_anchors(pairs_df, ["a", "b"], k, s)
    assert_rows(
        anchors_df, [(expected[a], pair_id, expected[b]) for a, pair_id, b in rows]
    )


def test_chunks_are_merged_without_python_udfs_or_extra_shuffle(spark):
    docs_df = make_documents_df(
        spark, [(1, make_random_prose(1)), (None, make_random_prose(2))]
    ).repartition(2, "doc_id")
    anchors_df = syncmers.character_anchors(docs_df, ["text"], 16, 5)
    assert re.findall("Python|Arrow|Exchange", get_executed_plan(anchors_df)) == [
        "Exchange"
    ]
    unchunked_df = docs_df.withColumn(
        "text", syncmers.anchors("text", 16, 5, syncmers.CHARACTERS)
    )
    assert_rows(anchors_df, unchunked_df.collect())


def compare_pairs(spark, pairs, compare_fn) -> list:
    anchors_df = make_df(spark, pairs, "a string, b string").select(
        *map(syncmers.anchors, "ab")
    )
    return [
        row[0]
        for row in anchors_df.toDF("a", "b").select(compare_fn("a", "b")).collect()
    ]


def test_detects_shared_seven_word_passage_in_any_context(spark):
    passages = {n: make_random_prose(n + 1, 7) for n in range(0, 800, 4)}
    pairs = [
        (
            f"{make_random_prose(n, 20)} {passage} {make_random_prose(n + 2, 9)}",
            f"{make_random_prose(n + 3, 3)}\n{passage}",
        )
        for n, passage in passages.items()
    ]
    for matches in compare_pairs(spark, pairs, syncmers.matches):
        assert {left - right for left, right in matches} == {17}


def test_likeness_is_jaccard_similarity_of_anchor_hashes(spark):
    text = make_random_prose(1, 400)
    other = make_random_prose(2, 400)
    pairs = [
        (text, text),
        (text, other),
        (text, f"{other} {text} {text}"),
        (None, ""),
        ("a", None),
    ]
    expected = []
    for pair in pairs:
        a, b = (
            {
                anchor % 2**32
                for anchor in reference_anchors(t or "", 5, 2, syncmers.WORDS)
            }
            for t in pair
        )
        expected.append(len(a & b) / len(a | b) if a | b else 1.0)
    assert compare_pairs(spark, pairs, syncmers.likeness) == expected
    assert expected == pytest.approx([1, 0, 0.5, 1, 0], abs=0.05)


def test_handles_edge_case_rows_and_empty_input_without_python_udfs_or_shuffle(spark):
    docs_df = make_edge_case_documents_df(spark)
    fingerprinted_df = syncmers.add_fingerprints(docs_df)
    expected = [
        reference_anchors(doc.text or "", 5, 2, syncmers.WORDS)
        for doc in docs_df.collect()
    ]
    assert_rows(
        fingerprinted_df.select(syncmers.parse_fingerprint("fingerprint")),
        zip(expected),
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(fingerprinted_df))
    assert_rows(syncmers.add_fingerprints(docs_df.limit(0)), [])
