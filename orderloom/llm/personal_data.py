"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text, producing the *plain* spans, and on each deobfuscated view of it.
Matches found only in a deobfuscated view are mapped back to source offsets and marked `disguised`.
Offsets are in code points, and end offsets are exclusive. All patterns run in linear time.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    sha2,
    size,
    transform,
    when,
)

from orderloom.llm import deobfuscation, tables
from orderloom.llm.tasks import make_text_udf

PII_KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "disguised": pa.bool_(),
}
_SPANS_ARROW_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))

_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]*+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_ALPHABETIC_TLD = re.compile(r"\.[A-Za-z]{2,}\Z")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add or replace `spans` with the PII in each full `text`, ordered by `PII_KINDS`, then offset.

    A plain span is kept even if an obfuscated span covers it. Null and empty texts have no spans.
    All rows are preserved, including duplicates, and no shuffle is needed.
    """
    spans_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(_find_spans_batch(texts), _SPANS_ARROW_TYPE),
        _SPANS_SCHEMA,
    )
    return docs.withColumn("spans", spans_udf("text"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `[EMAIL]`; overlapping spans share one tag.

    Null texts, texts without PII and all other columns are unchanged.
    """

    def mask_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            map(mask, texts.to_pylist(), _find_spans_batch(texts)), pa.string()
        )

    masked = make_text_udf(docs.sparkSession, mask_batch, "string")("text")
    return docs.withColumn("text", when(col("text").isNotNull(), masked))


def _find_spans_batch(texts: pa.StringArray) -> list[list[Span]]:
    """Find each text's spans. A fast prefilter skips the majority that have no PII candidates."""
    candidate_mask = pc.match_substring_regex(
        texts, deobfuscation.PREFILTER_PATTERN
    ).to_pylist()
    return [
        find_spans(text.as_py()) if matched else []
        for text, matched in zip(texts, candidate_mask)
    ]


def find_spans(text: str) -> list[Span]:
    matches: dict[tuple[str, int, int], bool] = {}
    for view_idx, view in enumerate(deobfuscation.iter_deobfuscated_views(text)):
        for kind, start, end in _detect_pii(view.text):
            # Require an alphabetic TLD in deobfuscated views to avoid matching prices like "10 @ 4.50".
            if (
                view_idx
                and kind == "email"
                and not _ALPHABETIC_TLD.search(view.text[start:end])
            ):
                continue
            matches.setdefault((kind, *view.to_source(start, end)), view_idx > 0)
    spans = (
        Span(*span_key, is_obfuscated) for span_key, is_obfuscated in matches.items()
    )
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def mask(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _detect_pii(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield each kind's leftmost matches that pass validation. Rejected matches are not rescanned."""
    for start, end in _find_email_addresses(text):
        yield "email", start, end
    numeric_detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in numeric_detectors:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_email_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets, scanning back from each domain to avoid testing every word as a mailbox."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        mailbox_length = _MAILBOX.match(text[min_start : domain.start()][::-1]).end()
        min_start = domain.end() if mailbox_length else domain.start()
        if mailbox_length:
            yield domain.start() - mailbox_length, domain.end()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 16 to 19 digits and passes the Luhn check."""
    digits = match.replace(" ", "").replace("-", "")
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        16 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's plain span counts and digest, plus all spans serialized as a string."""

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span.kind == kind)).cast("long")

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return find_personal_data(tables.read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
