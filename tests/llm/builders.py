"""Shared builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

CLASHING_NAMES = (
    "doc row rank words position start end count key cell score spans found cut hash shard block first a.b _place"
).split()

_SYLLABLES = (
    "an be cor di el fa gu ha ing jo ké lu men no or pa qua re st ti ul ve".split()
)


def make_documents(spark: SparkSession, rows, parts: int = 3) -> DataFrame:
    """Build documents from texts or (id, text) pairs, with extra columns that collide with internal column names."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    docs = spark.createDataFrame(pairs, "doc_id bigint, text string").coalesce(parts)
    return docs.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def make_prose(seed: int, num_words: int) -> str:
    """Generate seeded random sentences of synthetic words."""
    rng = random.Random(seed)

    def make_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) + rng.choice(
            ["", "", "", "", ",", "."]
        )

    return " ".join(make_word() for _ in range(num_words))


def make_distinct_words(prefix: str, count: int) -> str:
    """Return a text of ``count`` distinct words."""
    return " ".join(f"{prefix}{i}" for i in range(count))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
