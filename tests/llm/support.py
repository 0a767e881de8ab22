"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "Ünïcode ÉCOLE non-breaking 😀 漢字かな\x00nul",
    "  leading and trailing  \n\n\n  spaces   ",
    "a" * 3000,
    "la " * 700,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score spans fingerprint component_id node row block item leaks label best encoded counted "
    "tree part count word rank vector id m"
).split()


def make_documents(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def generate_text(
    seed: int, num_words: int, syllables: str = "ta re on in st ly an th er ou"
) -> str:
    """Generate deterministic sentences of synthetic words from the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)
