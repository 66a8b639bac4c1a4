"""Test that chat windows fit the token budget, cover each turn once, and prevent turn injection."""

from hashlib import sha256
from itertools import groupby
from random import Random

import pytest
from tokenizers import Tokenizer

from orderloom.llm import chat, chat_template, tables
from tests.llm.support import make_random_prose, with_conflicting_columns
from tests.support import LARGE_DATA_SETTINGS, assert_rows, configured, make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SMALL_BUDGET = chat.TokenBudget(
    tokens=200, history_turns=2, history_tokens=80, section_turns=16
)


@pytest.fixture(scope="module")
def path() -> str:
    return tables.tokenizer_path(tables.BYTE_PAIR_FILE)


def reference_digests(rows) -> list[tuple]:
    digests = []
    sorted_rows = sorted(
        rows, key=lambda r: (str(r[0]), r[1] is None, r[1], r[2] or "", r[3] or "")
    )
    for conv_id, conv_rows in groupby(sorted_rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        digests.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return digests


def assert_round_trip(windows, rows) -> None:
    assert_rows(
        chat.digest_conversations(windows).drop("formatted_chars", "n_windows"),
        reference_digests(rows),
    )


def test_role_and_text_cannot_inject_turn_delimiters():
    rng = Random(0)
    fragments = [*"<|\\\na", "%0A", chat_template.START, chat_template.END]
    for _ in range(3000):
        turns = [
            tuple("".join(rng.choices(fragments, k=n)) for n in (2, 7))
            for _ in range(2)
        ]
        formatted = "".join(chat_template.render(*turn) for turn in turns)
        assert formatted.count("<|") == 4
        assert chat_template.parse(formatted) == turns


def test_splits_long_conversation_within_token_budget(spark, path):
    # Synthetic data: a system turn followed by 300 turns of random words.
    rng = Random(0)
    tokenizer = Tokenizer.from_file(path)
    turns = [("system", "Be brief.")]
    turns += [
        (("user", "assistant")[n % 2], make_random_prose(n, rng.randint(0, 25)))
        for n in range(300)
    ]
    rows = [(7, 10 * index, *turn) for index, turn in enumerate(turns)]
    with configured(spark, LARGE_DATA_SETTINGS):
        windows = chat.format_windows(
            make_df(spark, reversed(rows), TURNS_SCHEMA), path, SMALL_BUDGET
        )
        assert_round_trip(windows, rows)
    windows = windows.orderBy("first_turn").collect()
    assert {window.n_context for window in windows} == {0, 1, 2, 3}
    for window in windows[1:]:
        first_turn, history_turns = window.first_turn, window.n_context - 1
        parsed = chat_template.parse(window.text)
        assert parsed == [
            turns[0],
            *turns[first_turn - history_turns : first_turn + window.n_turns],
        ]
        assert (
            len(tokenizer.encode(window.text)) == window.n_tokens <= SMALL_BUDGET.tokens
        )
        history_text = "".join(
            chat_template.render(*turn) for turn in parsed[1 : 1 + history_turns]
        )
        assert len(tokenizer.encode(history_text)) <= SMALL_BUDGET.history_tokens


def test_handles_edge_cases_and_empty_input(spark, path):
    # Synthetic data: nulls, ties, duplicates and a turn that far exceeds the token budget.
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (1, 1, "assistant", "é😀 <|x"),
    ]
    rows += [(1, 1, "assistant", ""), (None, 0, "system", "alone")]
    rows += [(2, 0, "assistant", "b")] * 40
    rows += [
        (3, 0, "user", "a"),
        (3, 1, "assistant", make_random_prose(0, 50_000)),
        (3, 2, "user", "c"),
    ]
    turns = with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA))
    windows = chat.format_windows(turns, path, SMALL_BUDGET)
    assert_round_trip(windows, rows)
    over_budget_df = windows.filter("over_budget")
    assert_rows(over_budget_df.select("conv_id", "first_turn", "n_turns"), [(3, 1, 1)])
    assert_round_trip(chat.format_windows(turns.limit(0), path), [])


def test_sample_conversations_round_trip(spark, sample_dir, path):
    turns = tables.read_conversations(spark, sample_dir)
    assert_round_trip(chat.format_windows(turns, path), turns.collect())
