"""Split conversations into training windows that fit a token budget.

A window contains whole turns: first the context (the system turn and a few preceding turns), then
as many new turns as fit. The loss covers only the assistant text of the new turns, so each response
is trained on exactly once, however often it is repeated as context.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm import chat_template, tables
from orderloom.llm.byte_pairs import batch_encoder
from orderloom.llm.tasks import distribute_package, whole_text
from orderloom.operators.ranking import running_totals
from orderloom.operators.skew import LookupTable

_WINDOW_SCHEMA = (
    "first_turn long, n_context int, n_turns int, n_tokens long, over_budget boolean, "
    "text string, loss_spans array<struct<start: long, end: long>>"
)
_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_windows long"
)
_BATCH_SIZE = 256


@dataclass(frozen=True)
class TokenBudget:
    """The token limit of a window, and limits on the history it repeats as context.

    A window never crosses a multiple of `section_turns`, so the sections of a very long
    conversation can be processed by separate tasks.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    section_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("the history must be shorter than a section")


def format_windows(
    turns: DataFrame, tokenizer_path: str, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Pack rows of `conv_id`, `turn`, `role` and `text` into training windows, one row per window.

    Each window has `conv_id`, `first_turn` (the zero-based index of its first new turn),
    `n_context` context turns, `n_turns` new turns, `n_tokens`, `text`, and `loss_spans` in code
    points. Nothing is truncated: a turn too long to fit alongside the system turn gets a window
    flagged `over_budget`.

    Every row is a turn, including duplicates. Turns are ordered by `turn` (nulls last), then role
    and text. A null role or text is treated as empty, and rows with a null `conv_id` form one
    conversation. The system turn is the first turn, if it has that role. Other columns are ignored.
    """
    distribute_package(turns.sparkSession)
    tokenizer = tables.broadcast_tokenizer(turns.sparkSession, tokenizer_path)
    schema = _schema_with_conv_id(turns, _WINDOW_SCHEMA)

    def iter_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for sections in _chunk_rows(_iter_rows(batches)):
            all_turns = [turn for section in sections for turn in section["turns"]]
            texts = [
                chat_template.render(turn["role"], turn["text"]) for turn in all_turns
            ]
            token_counts = (
                batch_encoder(tokenizer.value).encode(pa.array(texts)).value_lengths()
            )
            for turn, text, n_tokens in zip(all_turns, texts, token_counts.to_pylist()):
                turn.update(text=text, tokens=n_tokens)
            for section in sections:
                for window in _build_windows(
                    section["turns"], section["section"], budget
                ):
                    yield section["conversation"] | window

    return _group_turns_by_section(turns, budget).mapInArrow(
        lambda batches: _to_batches(iter_windows(batches), schema), schema
    )


def _group_turns_by_section(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Collect the sorted `turns` for each `conversation` and `section`.

    Nearly all conversations fit in one section and need a single shuffle. The turns of longer ones
    are first numbered in slices, and each section also receives the conversation's first turn and
    the few turns preceding the section.
    """
    turn = struct(
        isnull("turn").alias("unplaced"),
        "turn",
        whole_text("role").alias("role"),
        whole_text("text").alias("text"),
    )
    df = turns.select(struct("conv_id"), turn, xxhash64("conv_id"))
    df = df.toDF("conversation", "turn", "hash")
    section_size = budget.section_turns
    turn_counts = df.groupBy("hash").count()
    long_convs = LookupTable(
        turn_counts.where(col("count") > section_size).drop("count"), "hash"
    )

    turn_idx = col("running.turns") - 1
    last_section = floor((col("overall.turns") - 1) / section_size)
    max_section = when(
        turn_idx > 0, floor((turn_idx + budget.history_turns) / section_size)
    )
    section = explode(
        sequence(floor(turn_idx / section_size), least(max_section, last_section))
    ).alias("section")
    numbered = running_totals(
        long_convs.join_to(df, "semi"), ["conversation"], ["turn"], {"turns": lit(1)}
    )
    return (
        long_convs.join_to(df, "anti")
        .select("conversation", "turn", lit(0).alias("section"))
        .unionByName(numbered.select("conversation", "turn", section))
        .groupBy("conversation", "section")
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )


def _build_windows(
    turns: list[dict], section: int, budget: TokenBudget
) -> Iterator[dict]:
    """Yield one section's windows, finding their bounds by binary search on token prefix sums."""
    prefix_sums = list(accumulate((turn["tokens"] for turn in turns), initial=0))
    has_system = turns[0]["role"] == "system"
    n_overlap = 1 + budget.history_turns if section else 0
    first_new = n_overlap
    while first_new < len(turns):
        n_system = int(has_system and first_new > 0)
        available_tokens = budget.tokens - prefix_sums[n_system]
        min_offset = max(
            prefix_sums[first_new] - budget.history_tokens,
            prefix_sums[first_new + 1] - available_tokens,
        )
        start = bisect_left(
            prefix_sums,
            min_offset,
            max(n_system, first_new - budget.history_turns),
            first_new,
        )
        end = max(
            first_new + 1,
            bisect_right(prefix_sums, prefix_sums[start] + available_tokens) - 1,
        )
        window = _assemble_window(
            turns[:n_system] + turns[start:first_new], turns[first_new:end]
        )
        yield window | {
            "first_turn": section * budget.section_turns + first_new - n_overlap,
            "over_budget": window["n_tokens"] > budget.tokens,
        }
        first_new = end


def _assemble_window(context_turns: list[dict], new_turns: list[dict]) -> dict:
    offset = sum(len(turn["text"]) for turn in context_turns)
    loss_spans = []
    for turn in new_turns:
        if turn["role"] == "assistant":
            start, end = chat_template.text_span(turn["text"])
            loss_spans.append((offset + start, offset + end))
        offset += len(turn["text"])
    return {
        "n_context": len(context_turns),
        "n_turns": len(new_turns),
        "n_tokens": sum(turn["tokens"] for turn in context_turns + new_turns),
        "text": "".join(turn["text"] for turn in context_turns + new_turns),
        "loss_spans": loss_spans,
    }


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and compute a digest of each conversation's training content.

    `turns_sha256` hashes the role, a newline, the text and a newline for every non-context turn.
    `loss_sha256` hashes the unescaped text in the loss spans. Hashing is sequential, so all windows
    of a conversation are streamed through one task in small batches.
    """
    distribute_package(windows.sparkSession)
    schema = _schema_with_conv_id(windows, _DIGEST_SCHEMA)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, conv_windows in groupby(
            _iter_rows(batches), lambda window: window["conv_id"]
        ):
            yield {"conv_id": conv_id} | _compute_digest(conv_windows)

    return (
        windows.select("conv_id", "first_turn", "n_context", "text", "loss_spans")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(lambda batches: _to_batches(iter_digests(batches), schema), schema)
    )


def _compute_digest(windows: Iterable[dict]) -> dict:
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for window in windows:
        counts["n_windows"] += 1
        counts["formatted_chars"] += len(window["text"])
        for role, text in chat_template.parse(window["text"])[window["n_context"] :]:
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            target = chat_template.unescape(window["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(target)
            loss_hash.update(target.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _schema_with_conv_id(df: DataFrame, columns_ddl: str) -> StructType:
    id_type = df.schema["conv_id"].dataType.simpleString()
    return StructType.fromDDL(f"conv_id {id_type}, {columns_ddl}")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_SIZE):
            yield from batch.slice(offset, _BATCH_SIZE).to_pylist()


def _chunk_rows(rows: Iterator[dict]) -> Iterator[list[dict]]:
    return iter(lambda: list(islice(rows, _BATCH_SIZE)), [])


def _to_batches(rows: Iterator[dict], schema: StructType) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(chunk, to_arrow_schema(schema))
        for chunk in _chunk_rows(rows)
    )
