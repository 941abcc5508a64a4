"""Synthetic documents for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = """text_hash start end bytes spans kept bucket node component count row leaf line lines
    n_dropped size words weight position perplexity threshold token_ids decoded value values gaps
    docs facts l r _range""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "\x00",
    "Ünï cödé 漢字 😀",
    "a" * 5000,
]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(seed: int, n_words: int) -> str:
    """Generate random words from a vocabulary large enough to avoid accidental near-duplicates."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_random_text(rng.getrandbits(40), 1)
    return " ".join(words)


def assign_doc_ids(texts: Iterable[str | None], first: int = 0) -> list[tuple]:
    return list(enumerate(texts, first))


def create_documents_df(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, ``extra_schema`` and conflicting columns."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    df = spark.createDataFrame(rows, schema).coalesce(2)
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)
