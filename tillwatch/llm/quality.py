"""Scores document quality with boosted trees, using only text statistics as features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.batches import chunked_udf, segments_to_lists
from tillwatch.llm.boosted_trees import BoostingSettings, Forest, fit_forest
from tillwatch.llm.corpus import sanitize_text
from tillwatch.llm.sampling import bounded_sample
from tillwatch.llm.text_statistics import compute_text_statistics

FOREST_SCHEMA = "tree int, features array<long>, thresholds array<double>, leaves array<double>, bias double"


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Train a forest on the binary (0 or 1) labels of at most ``max_rows`` documents.

    Documents are sampled by hash, so the model does not depend on partitioning. ``max_rows`` also
    caps the number of rows broadcast or collected. Rows with a null id or any other label are
    skipped, duplicate rows count once, and a document with both labels is an example of each
    class. With no training examples, every text scores 0.5.
    """
    doc_id = F.col(id_column).alias("doc_id")
    valid_labels = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1))
        .select(doc_id, F.col(label_column).cast("int").alias("label"))
        .distinct()
    )
    sampled_labels = bounded_sample(valid_labels, max_rows, valid_labels.count())

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = _build_feature_matrix(texts)
        return segments_to_lists(
            matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1]
        )

    examples = (
        docs.select(doc_id, sanitize_text(text_column).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "label",
            chunked_udf(extract_features, "array<double>")("text").alias("row"),
        )
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "label", "row")
        .limit(max_rows)
        .toArrow()
    )
    features = examples["row"].combine_chunks().flatten().to_numpy()
    features = features.reshape(
        examples.num_rows, len(features) // max(examples.num_rows, 1)
    )
    return fit_forest(features, examples["label"].to_numpy(), settings)


def with_score(docs: DataFrame, forest: Forest, text_column: str = "text") -> DataFrame:
    """Add ``score``, the predicted probability that the text has label 1, without a shuffle.

    Null texts are scored as empty strings, long texts are not truncated, and identical texts get
    identical scores.
    """

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(forest.probabilities(_build_feature_matrix(texts)))

    return docs.withColumn(
        "score", chunked_udf(predict, "double")(sanitize_text(text_column))
    )


def forest_to_table(spark: SparkSession, forest: Forest) -> DataFrame:
    """Serialize a forest as one row per tree. Use :func:`forest_from_table` to load it."""
    tree_arrays = zip(
        forest.features.tolist(), forest.thresholds.tolist(), forest.leaves.tolist()
    )
    rows = [(tree, *values, forest.bias) for tree, values in enumerate(tree_arrays)]
    return spark.createDataFrame(rows, FOREST_SCHEMA)


def forest_from_table(table: DataFrame) -> Forest:
    _, features, thresholds, leaves, biases = zip(*table.orderBy("tree").collect())
    return Forest(np.array(features), np.array(thresholds), np.array(leaves), biases[0])


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))
