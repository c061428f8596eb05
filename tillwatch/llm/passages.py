"""Detects and removes passages that are exact or near duplicates of text in an earlier document.

1. Use compact windows to compute one signature per MinHash band for every passage.
2. Pair each occurrence of a signature with its first occurrence in the corpus, so the number of
   candidate pairs is linear, not quadratic, in the number of documents that contain a passage.
3. Extract and align the excerpts of each pair, and verify the spans by Jaccard similarity.
4. Compare any span that is not yet fully covered with all other earlier occurrences of its
   signature. This catches duplicates whose signature happens to occur first in a third document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.alignment import MatchSettings
from tillwatch.llm.batches import iter_chunks
from tillwatch.llm.compact_windows import compute_band_signatures
from tillwatch.llm.corpus import (
    document_key,
    hint_shuffle_hash,
    get_unique_column_name,
    sanitize_text,
)
from tillwatch.llm.excerpts import find_repeats_in_groups, find_repeats_in_pairs
from tillwatch.llm.expressions import let
from tillwatch.llm.steps import MaterializeFn, stored_steps
from tillwatch.llm.words import TokenizedTexts
from tillwatch.session import as_table

DOCUMENT_KEY = ["doc_id", "text_hash"]
SPAN_COLUMNS = [*DOCUMENT_KEY, "start", "end"]
SOURCE_SPAN_COLUMNS = [f"source_{name}" for name in SPAN_COLUMNS]
REPEATS_SCHEMA = "doc_id long, text_hash long, start int, end int, source_id long"

# Candidate pairs from the same two documents are verified together if they start in the same byte
# block and have a similar offset from their source. This bounds excerpt size for long documents.
BLOCK_BYTES = 16_384
DRIFT_BYTES = 1_024

# A signature's occurrences are hashed into shards of about this size, and each pair of shards is
# compared as one group. This bounds memory per task, even for heavily skewed signatures.
SHARE_PLACES = 4_096

# Each word falls in the spans of many signatures. A sample of the frequent signatures is verified
# in a first pass, so most words are already covered when the rest are verified in the second.
LARGE_GROUP_THRESHOLD = 64
AHEAD_ONE_IN = 8

CHUNK_BYTES = 1 << 20


def with_repeated_passages(
    docs: DataFrame,
    settings: MatchSettings = MatchSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``passages``: an array of ``start``, ``end`` (UTF-8 bytes, exclusive) and ``source_id``.

    A span of at least ``min_words`` words is a duplicate if a document with a smaller id contains
    the same span, or one that starts and ends with the same words and is similar enough overall.
    All exact duplicates are found. Near duplicates are searched for within ``min_words`` words of
    the spans that share a signature. Overlapping duplicates are merged into one passage, whose
    source is the smallest id found for them. The first document to contain a passage therefore
    keeps it, and repetition within a single document is ignored.

    Null, empty and short texts have no passages, and long texts are never truncated. Rows with the
    same id never match each other, so duplicate rows are preserved and get the same passages. Rows
    with a null id cannot be ordered, so they get no passages and are never used as a source.
    """
    key = document_key(id_column, text_column)
    texts = docs.where(F.col(id_column).isNotNull()).select(
        key.doc_id.alias("doc_id"),
        key.text_hash.alias("text_hash"),
        sanitize_text(text_column).cast("binary").alias("text"),
    )
    with stored_steps(docs.sparkSession) as store:
        shared_spans = store(_find_shared_signature_spans(texts, settings))
        later_spans = _find_later_occurrences(shared_spans, store)
        pairs = store(_pair_with_first_occurrence(later_spans))
        passages = store(
            _merged(
                _verify_pairs(pairs, store(_extract_excerpts(pairs, texts)), settings)
            )
        )
        in_first_pass = (F.col("n_places") > LARGE_GROUP_THRESHOLD) & (
            F.col("signature") % AHEAD_ONE_IN == 0
        )
        for pass_filter, materialize in (
            (in_first_pass, store),
            (~in_first_pass, as_table),
        ):
            new_repeats = _verify_groups(
                _find_unresolved_spans(later_spans.where(pass_filter), passages, store),
                texts,
                settings,
            )
            passages = materialize(
                _merged(
                    passages.select(*DOCUMENT_KEY, F.inline("passages")).union(
                        new_repeats
                    )
                )
            )

    join_key = get_unique_column_name(docs, "key")
    passages = hint_shuffle_hash(
        passages.select(F.struct(*DOCUMENT_KEY).alias(join_key), "passages")
    )
    joined = (
        docs.drop("passages")
        .withColumn(join_key, key)
        .join(passages, join_key, "left")
        .drop(join_key)
    )
    return joined.withColumn("passages", F.coalesce("passages", F.array()))


def remove_passages(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Remove the ``passages`` found by :func:`with_repeated_passages` from each text.

    Whitespace around a passage is preserved. Texts without passages, including nulls, are unchanged.
    """

    def strip_passages(text_bytes: Column) -> Column:
        starts = F.array_prepend("passages.end", 0)
        ends = F.array_append("passages.start", F.length(text_bytes))
        segments = F.zip_with(
            starts,
            ends,
            lambda a, b: F.substring(text_bytes, a + 1, b - a).cast("string"),
        )
        return F.array_join(segments, "")

    text = F.col(text_column)
    deduplicated = let(sanitize_text(text).cast("binary"), strip_passages)
    return docs.withColumn(
        text_column, F.when(F.size("passages") > 0, deduplicated).otherwise(text)
    )


def _find_shared_signature_spans(
    texts: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return the ``signature`` and span of each run of passages whose signature is not unique.

    Only a signature's first occurrence in each batch has to be counted across batches. Later
    occurrences are known to be shared, and are salted to spread frequent signatures over all tasks.
    Each span is padded by ``min_words`` words on both sides so the alignment can extend into them.
    """

    def iter_signature_spans(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for first_row, chunk in iter_chunks(batch["text"], CHUNK_BYTES):
            words = TokenizedTexts.of(chunk)
            shingles = words.shingles(settings.shingle_words)
            shingle_ranges = (
                words.offsets[:-1],
                words.offsets[1:] - settings.shingle_words + 1,
            )
            for band in range(settings.bands):
                seeds = range(
                    band, settings.bands * settings.hashes_per_band, settings.bands
                )
                hashes, first, last = compute_band_signatures(
                    shingles, *shingle_ranges, settings.width, seeds
                )
                rows = (
                    first_row + np.searchsorted(words.offsets, first, side="right") - 1
                )
                first = np.maximum(
                    first - settings.min_words, words.offsets[rows - first_row]
                )
                end = np.minimum(
                    last + 2 * settings.min_words, words.offsets[rows - first_row + 1]
                )
                columns = {
                    "signature": hashes.view(np.int64),
                    **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
                    "start": words.starts[first].astype(np.int32),
                    "end": words.ends[end - 1].astype(np.int32),
                }
                yield pa.table(columns)

    def iter_spans_with_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            spans = pa.concat_tables(iter_signature_spans(batch))
            _, first_indices, counts = np.unique(
                spans["signature"], return_index=True, return_counts=True
            )
            batch_counts = np.zeros(spans.num_rows, np.int32)
            batch_counts[first_indices] = counts
            yield from spans.append_column(
                "in_batch", pa.array(batch_counts)
            ).to_batches()

    schema = (
        "signature long, doc_id long, text_hash long, start int, end int, in_batch int"
    )
    is_batch_duplicate = F.col("in_batch") == 0
    salted_window = Window.partitionBy(
        "signature", F.when(is_batch_duplicate, F.hash(*SPAN_COLUMNS))
    )
    return (
        texts.mapInArrow(iter_spans_with_counts, schema)
        .withColumn("n_places", F.sum("in_batch").over(salted_window))
        .where(is_batch_duplicate | (F.col("n_places") > 1))
        .select("signature", *SPAN_COLUMNS)
    )


def _find_later_occurrences(shared_spans: DataFrame, store: MaterializeFn) -> DataFrame:
    """Return the spans in documents after their signature's first occurrence (``source``)."""
    first_span = F.min(F.struct(*SPAN_COLUMNS)).alias("source")
    n_occurrences = F.count("*").alias("n_places")
    first_occurrences = store(
        shared_spans.groupBy("signature").agg(first_span, n_occurrences)
    )
    return shared_spans.join(first_occurrences, "signature").where(
        F.col("doc_id") > F.col("source.doc_id")
    )


def _pair_with_first_occurrence(later_spans: DataFrame) -> DataFrame:
    """Pair each span with its signature's first occurrence, merging nearby pairs."""
    return (
        later_spans.groupBy(
            *DOCUMENT_KEY,
            F.col("source.doc_id").alias("source_doc_id"),
            F.col("source.text_hash").alias("source_text_hash"),
            F.floor(F.col("start") / BLOCK_BYTES),
            F.rint((F.col("start") - F.col("source.start")) / DRIFT_BYTES),
        )
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("source.start").alias("source_start"),
            F.max("source.end").alias("source_end"),
        )
        .select(*SPAN_COLUMNS, *SOURCE_SPAN_COLUMNS)
    )


def _extract_excerpts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the ``excerpt`` for each distinct span on either side of ``pairs``."""
    spans = (
        pairs.select(*SPAN_COLUMNS).union(pairs.select(*SOURCE_SPAN_COLUMNS)).distinct()
    )
    excerpt = F.substring("text", F.col("start") + 1, F.col("end") - F.col("start"))
    return (
        texts.join(hint_shuffle_hash(spans), DOCUMENT_KEY)
        .select(*SPAN_COLUMNS, excerpt.alias("excerpt"))
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, excerpts: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return the verified duplicate spans in each candidate pair, with their ``source_id``."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, chunk in iter_chunks(batch["excerpt"]):
                yield find_repeats_in_pairs(
                    batch.slice(first_row, len(chunk)), settings
                )

    return (
        pairs.join(
            excerpts.toDF(*SOURCE_SPAN_COLUMNS, "source_excerpt"), SOURCE_SPAN_COLUMNS
        )
        .join(excerpts, SPAN_COLUMNS)
        .mapInArrow(verify_batches, REPEATS_SCHEMA)
    )


def _find_unresolved_spans(
    later_spans: DataFrame, passages: DataFrame, store: MaterializeFn
) -> DataFrame:
    """Return spans not fully covered by ``passages``, plus earlier occurrences still to compare.

    Each row includes the passages that overlap it (``cuts``) and its signature's shard count.
    """
    start = F.col("start")
    end = F.col("end")
    doc_id = F.col("doc_id")
    overlapping = F.filter(
        "passages", lambda passage: (passage.start < end) & (passage.end > start)
    )
    occurrences = store(
        later_spans.where("n_places > 2")
        .join(hint_shuffle_hash(passages), DOCUMENT_KEY, "left")
        .select(
            "signature", *SPAN_COLUMNS, F.coalesce(overlapping, F.array()).alias("cuts")
        )
    )
    is_covered = F.exists(
        "cuts", lambda passage: (passage.start <= start) & (passage.end >= end)
    )
    unresolved_signatures = store(
        occurrences.groupBy("signature")
        .agg(
            F.min(doc_id).alias("first_id"),
            F.max(F.when(~is_covered, doc_id)).alias("last_id"),
            F.ceil(F.count("*") / SHARE_PLACES).alias("n_shares"),
        )
        .where("first_id < last_id")
    )
    candidates = occurrences.join(unresolved_signatures, "signature").where(
        "doc_id <= last_id"
    )
    return store(candidates.drop("first_id", "last_id"))


def _verify_groups(
    occurrences: DataFrame, texts: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return the duplicate spans among each signature's ``occurrences``, with ``source_id``."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _iter_complete_groups(batches):
            yield find_repeats_in_groups(
                groups.combine_chunks().to_batches()[0], settings
            )

    shard = F.pmod(F.xxhash64(*SPAN_COLUMNS), F.col("n_shares"))
    group_key = F.xxhash64(
        "signature", F.least(shard, "other"), F.greatest(shard, "other")
    )
    excerpt = F.substring("text", F.col("start") + 1, F.col("end") - F.col("start"))
    return (
        texts.join(hint_shuffle_hash(occurrences), DOCUMENT_KEY)
        .select(
            "signature", *SPAN_COLUMNS, "cuts", "n_shares", excerpt.alias("excerpt")
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1)))
        .where((F.col("other") != shard) | (F.col("n_shares") == 1))
        .select(group_key.alias("group"), *SPAN_COLUMNS, "cuts", "excerpt")
        .repartition("group")
        .sortWithinPartitions("group", *SPAN_COLUMNS)
        .mapInArrow(verify_batches, REPEATS_SCHEMA)
    )


def _iter_complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``group`` into small tables without splitting any group."""
    buffered, last_group = [], None
    for batch in batches:
        for first_row, chunk in iter_chunks(batch["excerpt"]):
            rows = batch.slice(first_row, len(chunk))
            groups = rows["group"].to_numpy()
            if buffered and groups[-1] != last_group:
                n_complete = int(np.searchsorted(groups, groups[-1]))
                yield pa.Table.from_batches([*buffered, rows.slice(0, n_complete)])
                buffered, rows = [], rows.slice(n_complete)
            buffered.append(rows)
            last_group = groups[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _merged(repeats: DataFrame) -> DataFrame:
    """Merge overlapping duplicate spans into a sorted ``passages`` array for each document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats.withColumn(
            "opening", F.when(F.col("start") > prev_max_end, F.col("start"))
        )
        .withColumn("opening", F.max("opening").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "opening")
        .agg(
            F.struct(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                F.min("source_id").alias("source_id"),
            ).alias("passage")
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("passage")).alias("passages"))
    )
