"""Synthetic test texts and helpers for building small document DataFrames."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.frames import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "word",
    "It's  they'll\n'VE  'd ''s x'",
    "a<|endoftext|>b <|endoftext|> <|endof",
    "text|> naïve café 日本語のテキスト 🙂👍🏽 ١٢٣ e\u0301",
    "no\u00a0break\u2028line\x0bvertical\x1cseparator\x85next\x00nul\ufeff",
    "#tag *bold* $5 100% a&b x|y <b>",
    "one two three four five six\none two three four five six\n\n\n \n ",
    "la " * 12,
]


def make_random_text(rng: random.Random, n_words: int) -> str:
    """Return ``n_words`` space-separated random words, nearly all of them distinct."""
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, enumerate(texts))


def get_values_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, sorted by the DataFrame's first column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]
