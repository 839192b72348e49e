"""Synthetic text generators and DataFrame helpers for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = """version size digest place line lines row item key labels fold corpus count group content unit shard
component_id seed payload original pivot distance a.b""".split()


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        num_removed, num_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[pos : pos + num_removed] = generate_words(rng, num_added)
    return words


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    id_column: str = "doc_id",
) -> DataFrame:
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({id_column: ids, "text": texts})).coalesce(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def has_clashing_columns(rows: DataFrame) -> bool:
    """Check that the columns added by :func:`with_clashing_columns` are still last and unchanged."""
    return (
        rows.columns[-len(CLASHING_COLUMNS) :] == CLASHING_COLUMNS
        and list(rows.first()[-len(CLASHING_COLUMNS) :]) == CLASHING_COLUMNS
    )
