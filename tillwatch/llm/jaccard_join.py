"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

Unrelated texts are all at distance 1 from each other, so pivots cannot separate them. Two lossless
prefix filters therefore split the corpus into initial regions of overlapping texts, and the
metric-space join in :mod:`tillwatch.llm.voronoi` then finds every matching pair within them:

1. Under any fixed ordering, two sets with similarity t share m shingles within their prefixes (the
   first 1 - t of each set, plus m more shingles). Ordering longest first prunes most sets without
   counting all their shingles.
2. The shingles of the remaining sets are counted and ordered by ascending frequency. Matching sets
   share a shingle within the first 1 - t of each, and the sets that do so form a region.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.batches import (
    chunked_udf,
    segments_to_lists,
    lengths_to_offsets,
    get_segment_positions,
    sum_segments,
)
from tillwatch.llm.components import find_connected_components, orient_edges
from tillwatch.llm.corpus import (
    document_key,
    hint_shuffle_hash,
    get_unique_column_name,
    sanitize_text,
)
from tillwatch.llm.steps import MaterializeFn, stored_steps
from tillwatch.llm.voronoi import TaskSizeLimits, similarity_join_regions
from tillwatch.llm.words import TokenizedTexts, splitmix64
from tillwatch.session import as_table

# Columns of the 128-bit digest that identifies identical shingle sets.
DIGEST_COLUMNS = ["digest", "checksum"]

# In the first prefix filter, m is 1 plus one per this many shingles. Affects only performance.
SHINGLE_SAMPLE_INTERVAL = 10


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    task: TaskSizeLimits = TaskSizeLimits(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``copy_of`` and ``component_id`` for each input row.

    ``copy_of`` is the lowest id with an identical shingle set, and ``component_id`` is the lowest
    id in the row's connected component.

    Each document is represented by its distinct word shingles, ASCII-lowercased and compared by
    64-bit hash. A text shorter than one shingle yields a single shingle. Two documents match if
    their Jaccard similarity is greater than or equal to ``similarity``. Identical sets are
    deduplicated before the join, so exact copies generate no pairs. Texts are never truncated.

    Null, empty or blank texts have no shingles and match nothing. Duplicate rows are preserved and
    get the same result. Rows that share an id are each compared by their own text. Rows with a null
    id match like any other, and a component containing only such rows has a null ``component_id``.
    """
    groups = _assign_groups(
        docs, shingle_words, similarity, id_column, text_column, task
    )
    return groups.selectExpr(
        "key.doc_id",
        "n_shingles",
        "copy_of.doc_id AS copy_of",
        "first.doc_id AS component_id",
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    task: TaskSizeLimits = TaskSizeLimits(),
) -> DataFrame:
    """Return every matching pair as ``doc_id``, ``other_id`` and ``similarity``.

    Matches are defined as in :func:`find_near_duplicate_groups`. Identical sets appear once, under
    their ``copy_of`` id, and each pair appears once, with the lower id first. A cluster of n near
    duplicates yields up to n (n - 1) / 2 pairs, which grouping alone does not need to enumerate.
    """
    threshold = _parse_threshold(similarity, shingle_words)
    texts = _select_keyed_texts(docs, id_column, text_column)
    with stored_steps(docs.sparkSession) as materialize:
        *_, nodes = _deduplicate_shingle_sets(
            texts, shingle_words, threshold, materialize
        )
        region_members = _assign_initial_regions(nodes, threshold, materialize)
        shingle_sets = nodes.select("node", "shingles")
        edges = similarity_join_regions(
            region_members, shingle_sets, threshold, task, materialize, every_link=True
        )
        endpoints = nodes.select("node", "key.doc_id", "shingles")
        pairs = orient_edges(edges).distinct().join(endpoints, "node")
        pairs = pairs.join(endpoints.toDF("other", "other_id", "others"), "other")
        intersection_size = F.size(F.array_intersect("shingles", "others"))
        sorted_ids = F.array_sort(F.array("doc_id", "other_id"))
        jaccard = intersection_size / (
            F.size("shingles") + F.size("others") - intersection_size
        )
        return as_table(
            pairs.select(sorted_ids[0], sorted_ids[1], jaccard).toDF(
                "doc_id", "other_id", "similarity"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    task: TaskSizeLimits = TaskSizeLimits(),
) -> DataFrame:
    """Keep the row with the lowest id in each group from :func:`find_near_duplicate_groups`.

    Rows with the same id and text are deduplicated. Documents without words belong to no group
    and are kept.
    """
    groups = _assign_groups(
        docs, shingle_words, similarity, id_column, text_column, task
    )
    key_column = get_unique_column_name(docs, "key")
    canonical_keys = groups.where(F.col("key") == F.col("first")).select(
        F.col("key").alias(key_column)
    )
    keyed_docs = docs.withColumn(
        key_column, document_key(id_column, text_column)
    ).dropDuplicates([key_column])
    return keyed_docs.join(canonical_keys.distinct(), key_column, "left_semi").drop(
        key_column
    )


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    similarity: float,
    id_column: str,
    text_column: str,
    task: TaskSizeLimits,
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, along with two canonical keys.

    ``copy_of`` is the lowest key with the same shingle set; ``first`` is the lowest in the group.
    """
    threshold = _parse_threshold(similarity, shingle_words)
    texts = _select_keyed_texts(docs, id_column, text_column)
    with stored_steps(docs.sparkSession) as materialize:
        row_digests, distinct_sets, nodes = _deduplicate_shingle_sets(
            texts, shingle_words, threshold, materialize
        )
        region_members = _assign_initial_regions(nodes, threshold, materialize)
        edges = similarity_join_regions(
            region_members,
            nodes.select("node", "shingles"),
            threshold,
            task,
            materialize,
        )

        components = nodes.join(
            find_connected_components(edges, materialize), "node"
        ).select("root", "key")
        canonical_keys = materialize(
            components.groupBy("root").agg(
                _min_key_nulls_last("key").alias("first_linked")
            )
        )
        key_mapping = components.join(canonical_keys, "root").select(
            F.col("key").alias("first"), "first_linked"
        )
        distinct_sets = materialize(
            distinct_sets.join(key_mapping, "first", "left").select(
                *DIGEST_COLUMNS, "first", "first_linked"
            )
        )
        return as_table(
            row_digests.join(distinct_sets, DIGEST_COLUMNS, "left").select(
                "key",
                "n_shingles",
                F.coalesce("first", "key").alias("copy_of"),
                F.coalesce("first_linked", "first", "key").alias("first"),
            )
        )


def _parse_threshold(similarity: float, shingle_words: int) -> Fraction:
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "The similarity must be above 0 and at most 1, and shingles need words."
        )
    return Fraction(similarity).limit_denominator(1_000_000)


def _select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    key = document_key(id_column, text_column)
    return docs.select(key.alias("key"), sanitize_text(text_column).alias("text"))


def _deduplicate_shingle_sets(
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    materialize: MaterializeFn,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return row digests, each digest's ``first`` key, and the sets that pass the first filter."""
    with stored_steps(texts.sparkSession) as materialize_temp:
        prefixes = materialize_temp(
            _build_shingle_sets(texts, shingle_words, threshold)
        )
        row_digests = materialize(prefixes.drop("shingles"))
        unshared_counts = materialize(_count_unshared_shingles(prefixes))
    distinct_sets = materialize(
        row_digests.where("n_shingles > 0")
        .groupBy(*DIGEST_COLUMNS, "n_spare")
        .agg(_min_key_nulls_last("key"))
    )
    candidate_keys = materialize(
        distinct_sets.join(unshared_counts, "digest", "left")
        .where("coalesce(n_unshared, 0) <= n_spare")
        .select(F.col("first").alias("key"))
    )
    nodes = materialize(
        _build_shingle_sets(
            texts.join(hint_shuffle_hash(candidate_keys), "key", "left_semi"),
            shingle_words,
        )
        .dropDuplicates(["key"])
        .withColumn("node", F.monotonically_increasing_id())
    )
    return row_digests, distinct_sets, nodes


def _min_key_nulls_last(key_column: str) -> Column:
    """Aggregate to the minimum key, ordering null ids last."""
    sort_key = F.struct(
        F.col(key_column).doc_id.isNull().alias("is_unnamed"),
        F.col(key_column).alias("key"),
    )
    return F.min(sort_key).key.alias("first")


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction = Fraction(0)
) -> DataFrame:
    """Compute each set's size, digest and prefix ``shingles`` for the first prefix filter.

    A set cannot match if more than ``n_spare`` of its prefix shingles appear in no other set's
    prefix. Without a ``threshold``, the prefix is the entire set.
    """

    def compute_shingle_sets(chunk: pa.Array) -> pa.Array:
        hashes, offsets = TokenizedTexts.of(chunk).shingle_sets(shingle_words)
        sizes = np.diff(offsets)
        mixed_hashes = splitmix64(hashes)
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        prefix_lengths = np.minimum(
            sizes, sizes - min_overlap + 1 + sizes // SHINGLE_SAMPLE_INTERVAL
        )
        prefix_hashes = hashes[
            get_segment_positions(offsets) < np.repeat(prefix_lengths, sizes)
        ]
        fields = {
            "n_shingles": sizes,
            "digest": sum_segments(mixed_hashes, offsets).view(np.int64),
            "checksum": sum_segments(splitmix64(mixed_hashes), offsets).view(np.int64),
            "n_spare": prefix_lengths - 1 - min_overlap // SHINGLE_SAMPLE_INTERVAL,
            "shingles": segments_to_lists(
                prefix_hashes.view(np.int64), lengths_to_offsets(prefix_lengths)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "n_shingles long, digest long, checksum long, n_spare long, shingles array<long>"
    shingle_sets = texts.select(
        "key", chunked_udf(compute_shingle_sets, schema)("text").alias("set")
    )
    return shingle_sets.select("key", "set.*")


def _count_unshared_shingles(prefixes: DataFrame) -> DataFrame:
    """Count the prefix shingles unique to each digest, as ``n_unshared``.

    This needs only two aggregations, so frequent shingles add little cost.
    """
    return (
        prefixes.select("digest", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("digest").alias("digest"), F.max("digest").alias("last"))
        .where(F.col("digest") == F.col("last"))
        .groupBy("digest")
        .agg(F.count("*").alias("n_unshared"))
    )


def _assign_initial_regions(
    nodes: DataFrame, threshold: Fraction, materialize: MaterializeFn
) -> DataFrame:
    """Assign nodes to regions using the second prefix filter.

    A region's id is the lowest node id containing a given rare shingle. Near duplicates map to the
    same id through most of their shingles, so each node belongs to few regions.
    """
    node_shingles = nodes.select("node", F.explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        node_shingles.groupBy("shingle")
        .agg(F.count("*").alias("n_holders"), F.min("node").alias("region"))
        .where("n_holders > 1")
    )
    shingle_counts = (
        node_shingles.join(shared_shingles, "shingle")
        .groupBy("node", "n_holders", "region")
        .count()
    )

    node_window = Window.partitionBy("node")
    frequency_window = node_window.orderBy(F.desc("n_holders"), F.desc("region"))
    set_size = F.col("n_shingles")
    return materialize(
        shingle_counts.join(nodes.select("node", "n_shingles"), "node")
        .withColumn("n_unshared", set_size - F.sum("count").over(node_window))
        .withColumn("n_as_common", F.sum("count").over(frequency_window))
        .where(
            F.col("n_as_common") * threshold.denominator
            >= set_size * threshold.numerator
        )
        .select("region", "node", "n_shingles", "n_unshared")
        .distinct()
    )
