"""Queries that run each operator on a full corpus table with production settings."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import (
    byte_bpe,
    html_text,
    jaccard_join,
    packing,
    passages,
    pivot_search,
    quality,
    secret_scan,
    tokens,
)
from tillwatch.llm.corpus import read_table, get_tokenizer_path

MIN_QUALITY = 0.3

# Independent DuckDB reference implementations of two queries. Tests compare them against Spark.
NEAREST_VECTORS_SQL = (
    Path(__file__).parent / "sql" / "nearest_vectors.sql"
).read_text()
DUPLICATE_GROUPS_SQL = (
    Path(__file__).parent / "sql" / "duplicate_groups.sql"
).read_text()


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches."""
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    docs = read_table(spark, corpus_dir, "documents")
    return secret_scan.with_secrets(docs, whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    ranks = byte_bpe.read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode(read_table(spark, corpus_dir, "documents"), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate text in an earlier document."""
    with_passages = passages.with_repeated_passages(
        read_table(spark, corpus_dir, "documents")
    )
    with_lengths = with_passages.select(
        "doc_id", "text", "passages", F.length("text").alias("n_chars")
    )
    n_removed = F.coalesce(F.col("n_chars") - F.length("text"), F.lit(0))
    return passages.remove_passages(with_lengths).select(
        "doc_id",
        "text",
        F.size("passages").cast("long").alias("n_passages"),
        n_removed.cast("long").alias("n_removed_chars"),
        "passages",
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 20 neighbors of every 20th embedding by quantized inner product."""
    vector = pivot_search.quantize(F.col("embedding"), scale=64).alias("vector")
    vectors = read_table(spark, corpus_dir, "embeddings").select("vec_id", vector)
    index = pivot_search.build_index(vectors)
    return pivot_search.search(index, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, corpus_dir, "documents")
    groups = jaccard_join.find_near_duplicate_groups(
        docs, shingle_words=4, similarity=0.85
    )
    return groups.drop("copy_of")


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position.

    Each chunk's token ids are replaced by a checksum to avoid shuffling them.
    """
    return packing.pack(
        build_checksummed_pieces(read_table(spark, corpus_dir, "documents")).drop(
            "token_ids"
        )
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    pages = html_text.with_text(read_table(spark, corpus_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    return with_quality(docs, labels).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a quality ``score`` from a forest trained with 20% of the document ids held out."""
    return quality.with_score(docs, quality.train(docs, labels.where(~_is_held_out())))


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks of at most 2,048 tokens, each with an ``ids_crc32`` checksum."""
    chunks = tokens.tokenize_into_chunks(docs, get_tokenizer_path("word_bpe_49k.json"))
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
