"""Plain PII spans match a regex reference, and obfuscated spans map to their original offsets."""

import re
from hashlib import sha256
from random import Random

import pyarrow.compute as pc
import pytest

from orderloom.llm import deobfuscation, personal_data, tables
from orderloom.llm.personal_data import find_spans
from tests.llm.support import make_documents_df, make_edge_case_documents_df
from tests.support import assert_rows


def passes_luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda address, _: max(map(int, address.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def make_random_texts(fragments: list[str], count: int) -> list[str]:
    rng = Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(count)]


def test_plain_spans_match_regex_reference():
    # Synthetic fragments of addresses and numbers.
    fragments = [
        *"@@...+- (_aé😀07",
        "255",
        "256",
        "0001",
        "1.2",
        "a.b",
        "4111",
        "4111111111111111",
    ]
    for text in make_random_texts(fragments, 8000):
        assert [
            span[:3] for span in find_spans(text) if not span.disguised
        ] == reference_spans(text)


def test_prefilter_has_no_false_negatives():
    fragments = [
        "one",
        "two ",
        "FÜNF",
        "plus ",
        " at ",
        " dot ",
        "_at_",
        ".",
        "-",
        " ",
        "com",
        "x",
    ]
    words = [
        "x",
        "x.com",
        "com",
        " at ",
        " AT ",
        " arroba ",
        " punto ",
        "&commat;",
        "&period;",
    ]
    numbers = ["plus ", "+", "triple ", "double-", "one", "two ", "."]
    for text in (
        text
        for parts in (fragments, words, numbers)
        for text in make_random_texts(parts, 3000)
    ):
        assert (
            not find_spans(text)
            or pc.match_substring_regex(text, deobfuscation.PREFILTER_PATTERN).as_py()
        )


# Synthetic data: none of these identifiers belongs to a real person.
@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jane [at] example [dot] com"),
        ("email", "jane.doe(AT)mail.example(.)org"),
        ("email", "jane dot doe at example dot co dot uk"),
        ("email", "jane_at_example_dot_com"),
        ("email", "j\N{CYRILLIC SMALL LETTER A}ne＠exam\N{ZERO WIDTH SPACE}ple．cοm"),
        ("email", "ﬁona @ example.com"),
        ("email", "jane AT example.com"),
        ("email", "jane dot doe at example.com"),
        ("email", "jane&#64;example&#x2E;com"),
        ("email", "jane%40example.com"),
        ("email", "juana arroba example punto es"),
        ("email", "jeanne [arobase] example [point] org"),
        ("email", "johanna (ät) example (Punkt) net"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "one nine two dot zero dot 2 dot one"),
        ("ip", "١٩٢.٠.٢.١"),
        ("card", "four one one one 1111 １１１１ eins-eins-eins-eins"),
        ("card", "4111 1111 1one11 1111"),
        ("phone", "plus one two zero two, five five five, zero one four three"),
        ("phone", "plus one two zero two, triple five, zero one Double-Four"),
        ("phone", "＋1 (202) 555–0143"),
    ],
)
def test_detects_obfuscated_identifier_at_original_offsets(kind, disguise):
    text = f"😀\N{ZERO WIDTH JOINER}ﬃ ｗrite (dot) me, two three times: {disguise} … thanks"
    (span,) = find_spans(text)
    assert (span.kind, text[span.start : span.end], span.disguised) == (
        kind,
        disguise,
        True,
    )


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot com years, or at example.com, at one or two.",
        "We meet at noon dot product in hand. Buy 10 @ 4.50.",
        "SHOP AT EXAMPLE.COM, or get report.pdf at example.com.",
        "A red dot marks the sale at example.com. We stop at this point in time.",
        "They met at some point in May, and at one point we left at no point of return.",
        "Привет, это обычный текст。Version 1.2.3 has un deux trois.",
    ],
)
def test_no_false_positives_in_ordinary_prose(text):
    assert find_spans(text) == []


def test_words_adjacent_to_plain_identifier_add_no_spans():
    # Synthetic identifiers.
    text = "it at jo.63@mail.example.com un +1 (202) 555-0143 un"
    assert [span.disguised for span in find_spans(text)] == [False, False]


@pytest.mark.parametrize(
    "piece",
    [
        "a",
        "1",
        "1.",
        "a@",
        "@a.b ",
        "+1 ",
        "one ",
        " at a dot ",
        "я",
        "a at b.com ",
        "double ",
    ],
)
def test_scans_repetitive_input_in_linear_time(piece):
    find_spans(piece * 100_000 + "@")


def test_report_matches_reference_on_sample_documents(spark, sample_dir):
    expected = []
    for doc_id, text in (
        tables.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    ):
        spans = reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in personal_data.PII_KINDS
        ]
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert_rows(personal_data.personal_data_report(spark, sample_dir), expected)


def test_masking_covers_overlapping_spans(spark):
    # Synthetic identifiers. The plain email match starts after the Cyrillic letter.
    text = "é j\N{CYRILLIC SMALL LETTER O}hn@example.com or 192.0.2.1!"
    masked_df = personal_data.mask_personal_data(make_documents_df(spark, [(1, text)]))
    assert [span.disguised for span in find_spans(text)] == [True, False, False]
    assert_rows(masked_df.select("text"), [("é [EMAIL] or [IP]!",)])


def test_edge_case_rows_and_empty_input_are_unchanged(spark):
    docs_df = make_edge_case_documents_df(spark)
    assert_rows(personal_data.mask_personal_data(docs_df), docs_df.collect())
    assert_rows(
        personal_data.find_personal_data(docs_df).select("spans"),
        [([],)] * docs_df.count(),
    )
    assert_rows(personal_data.find_personal_data(docs_df.limit(0)), [])
