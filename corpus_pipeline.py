"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
All stages except the last preserve the input columns. Empty input produces empty output, and
columns other than ``doc_id``, ``text`` and ``n_chars`` pass through unread, regardless of their
names and values.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import jaccard_join, packing, passages, queries, secret_scan
from tillwatch.llm.corpus import read_table
from tillwatch.llm.steps import stored_steps
from tillwatch.session import as_table, build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty text."""

    def filter_by_quality(df: DataFrame) -> DataFrame:
        scored_df = queries.with_quality(df, read_table(spark, sf_dir, "labels"))
        return scored_df.where(F.col("score") >= queries.MIN_QUALITY)

    return _apply_preserving_columns(docs, filter_by_quality)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group, and deduplicate identical rows.

    Null and empty texts are never treated as duplicates.
    """
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left blank.

    Rows whose text is already null or empty are kept unchanged.
    """

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        deduped_df = passages.remove_passages(passages.with_repeated_passages(df))
        return deduped_df.where((F.size("passages") == 0) | F.col("text").rlike(r"\S"))

    return _update_char_count(_apply_preserving_columns(docs, deduplicate_passages))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and null text stays null."""

    def scan_and_redact(df: DataFrame) -> DataFrame:
        return secret_scan.redact(secret_scan.with_secrets(df))

    return _update_char_count(_apply_preserving_columns(docs, scan_and_redact))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. Null or empty text yields a single EOS token."""
    return packing.pack(queries.build_checksummed_pieces(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *cleaning_stages, (_, packing_stage) = STAGES
    with stored_steps(spark) as materialize:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return as_table(packing_stage(spark, docs, sf_dir))


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels as Parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.data)).write.parquet(
        args.output
    )


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which may filter rows and rewrite text, and restore the input columns.

    Columns other than ``doc_id`` and ``text`` are temporarily aliased to avoid name collisions.
    """
    aliases = {name: f"column_{i}" for i, name in enumerate(docs.columns)}
    safe_names = [
        name if name in ("doc_id", "text") else aliases[name] for name in docs.columns
    ]
    return transform(docs.toDF(*safe_names)).select(safe_names).toDF(*docs.columns)


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text length, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))


if __name__ == "__main__":
    main()
