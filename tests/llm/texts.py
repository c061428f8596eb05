"""Synthetic text generators and DataFrame helpers for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "é𝄞 日本語\u00a0\u200b\0", "a " * 300]


def words(count: int, seed: int, vocabulary: int = 1_000_000) -> list[str]:
    rng = random.Random(seed)
    return [f"wö{rng.randrange(vocabulary)}" for _ in range(count)]


def prose(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def apply_random_edits(original: list[str], n_edits: int, seed: int) -> list[str]:
    rng, edited = random.Random(seed), list(original)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{seed}x{index}"
    return edited


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)))


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def collect_column(df: DataFrame, column: str, order_by: str = "doc_id") -> list:
    return df.toArrow().sort_by(order_by)[column].to_pylist()
