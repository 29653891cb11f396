"""Test helpers for generating synthetic text and small document DataFrames."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that collide with the operators' internal columns or need quoting.
CLASHING_NAMES = (
    *"doc row found kept cut rest result first firsts spans digest size owner ids stratum rank place".split(),
    *("_serial", "_right_doc", "a.b", "two words"),
)


def generate_text(seed: object, n_words: int = 80) -> str:
    """Generate ten-word sentences of random words. Each seed produces a distinct text."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )
    return " ".join(
        word + "." * (i % 10 == 0 or i == n_words)
        for i, word in enumerate(words, start=1)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{mark}x{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    return make_df(
        spark,
        "doc_id long, text string",
        texts.items() if isinstance(texts, Mapping) else texts,
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()
