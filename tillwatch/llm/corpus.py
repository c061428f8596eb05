"""Helpers for reading and working with corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``name`` in ``directory``."""
    return spark.read.parquet(f"{directory.rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key of id and text hash, which distinguishes null or duplicate ids.

    Keys sort by id, nulls first.
    """
    return F.struct(
        F.col(id_column).cast("long").alias("doc_id"),
        F.xxhash64(sanitize_text(text_column)).alias("text_hash"),
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with the narrow ``df`` as build side, to avoid sorting the texts."""
    return df.hint("shuffle_hash")


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that does not collide with any in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
