"""Tests for the quality classifier: text statistics, tree traversal and held-out accuracy."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    prose,
    table,
)
from tillwatch.llm import quality, queries
from tillwatch.llm.boosted_trees import fit_forest
from tillwatch.llm.corpus import read_table
from tillwatch.llm.text_statistics import compute_text_statistics

LABELS_SCHEMA = "doc_id long, quality int"


def junk(count: int, seed: int) -> str:
    """Return deliberately corrupted synthetic text."""
    return prose(count, seed).replace(" ", "$$$ ")


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics(pa.array(["", "Go on.\n\n go on\nGo on.", " \n"]))
    assert not any(values[0] for values in stats.values())
    expected = {
        "n_bytes": 21,
        "upper_share": 2 / 21,
        "n_words": 6,
        "mean_word_bytes": 14 / 6,
        "distinct_word_share": 3 / 6,
        "n_lines": 3,
        "ended_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)


def test_forest_learns_feature_interaction_and_matches_manual_traversal():
    rows = np.random.default_rng(1).random((3000, 5))
    labels = ((rows[:, 1] > 0.4) ^ (rows[:, 3] > 0.7)).astype(int)
    forest = fit_forest(rows[:2000], labels[:2000])
    probabilities = forest.probabilities(rows[2000:])
    assert ((probabilities > 0.5) == labels[2000:]).mean() > 0.97

    for row, probability in zip(rows[2000:2020], probabilities):
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + math.exp(-margin)))


def test_trains_and_scores_edge_case_rows_with_serialization_round_trip(spark):
    rows = [(i, (prose if i % 2 else junk)(20 + i, i)) for i in range(120)]
    labels = [
        *((i, i % 2) for i in range(120)),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (999, 0),
    ]
    docs = table(spark, [*rows, rows[1], (None, "x")])
    docs = docs.selectExpr("*", "1 label", "2 score", "3 row")
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    forest = quality.train(docs, labels, max_rows=80)
    repartitioned_forest = quality.train(
        docs.repartition(3), labels.repartition(2), max_rows=80
    )
    assert np.array_equal(forest.leaves, repartitioned_forest.leaves)

    reloaded = quality.forest_from_table(quality.forest_to_table(spark, forest))
    texts = [
        prose(200_000, 1),
        f"{prose(2_000, 2)} {junk(200_000, 3)}",
        *EDGE_CASE_TEXTS,
    ]
    good_score, bad_score, *edge_scores = collect_column(
        quality.with_score(make_documents_df(spark, texts), reloaded), "score"
    )
    assert good_score > 0.9 and bad_score < 0.1
    assert edge_scores[0] == edge_scores[1] and all(
        0 <= score <= 1 for score in edge_scores
    )
    assert quality.with_score(docs, forest).columns == docs.columns


def test_handles_empty_labels_and_documents(spark):
    forest = quality.train(table(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert collect_column(
        quality.with_score(make_documents_df(spark, ["a", None]), forest), "score"
    ) == [0.5, 0.5]
    assert quality.with_score(table(spark, []), forest).collect() == []


def test_held_out_accuracy_is_high_without_label_leakage(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores = queries.quality_scores(spark, sample_dir).toPandas().sort_values("doc_id")
    assert list(scores.held_out) == [
        zlib.crc32(str(i).encode()) % 5 == 0 for i in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(labels.toPandas())
    assert (held_out.predicted == held_out.quality).mean() >= 0.95

    is_held_out = F.col("doc_id").isin(held_out.doc_id.tolist())
    flipped_labels = labels.withColumn(
        "quality", F.abs(F.col("quality") - is_held_out.cast("int"))
    )
    assert collect_column(queries.with_quality(docs, flipped_labels), "score") == list(
        scores.score
    )
