"""Helpers for building small test corpora."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "ids n_tokens n_bytes over_limit decoded spans score lang_pred prediction fingerprint row rank "
    "group first shard offset start draw excerpt cell profile topic value count section hash"
).split()

# Synthetic text fragments that exercise tokenizer edge cases.
_EDGE_CASE_FRAGMENTS = [
    *"' s t re ll 've a the 1 23 ! - é 梦 😀 ▁ ٣ <s> <|endoftext|> <|endof".split(" "),
    *(" ", "  ", "\n", "\t", "\xa0", "\N{EM SPACE}", "\x1c", "\x85", "\0"),
    *("e\N{COMBINING ACUTE ACCENT}", "=" * 40, "a" * 70, " " * 33),
]


def make_edge_case_texts(count: int = 400) -> list[str]:
    """Generate short random combinations of edge-case fragments, plus long repetitive words."""
    rng = Random(0)
    short_texts = [
        "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randint(0, 60)))
        for _ in range(count)
    ]
    noise = "".join(rng.choices("abcdefgh", k=20_000))
    return [
        *short_texts,
        "b" + "a" * 50_000,
        "x" + "abc" * 9_000,
        " " * 9_001 + "x",
        noise,
    ]


def make_random_prose(seed: int, num_words: int = 200) -> str:
    rng = Random(seed)
    letters = (rng.choices("abcdefgh", k=rng.randint(2, 8)) for _ in range(num_words))
    return " ".join(map("".join, letters))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text)` pairs."""
    document_rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in rows
    ]
    return make_df(spark, document_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of edge-case documents.

    Covers nulls in every column; empty, blank and long texts; duplicate rows; and conflicting
    column names.
    """
    rows = [
        (1, None, "en", "web", None),
        (2, "", None, "web", 0),
        (3, " \n\t", "de", None, 3),
        (4, make_random_prose(4), "en", "web", None),
        (4, make_random_prose(4), "en", "web", None),
        (4, make_random_prose(5), "de", "books", -1),
        (None, make_random_prose(6), None, None, None),
        (-7, make_random_prose(7, 60_000), "de", "books", 1),
        (8, "Été 梦😀", "fr", "web", 6),
    ]
    return with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
