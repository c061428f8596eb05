"""End-to-end pipeline tests on a synthetic corpus with a test case for each of the five stages."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.texts import prose
from tillwatch.llm import queries
from tillwatch.session import as_table, get_checkpoint_dir
from tillwatch.sources.locations import HadoopPath

DOCS_SCHEMA = "doc_id long, text string, n_chars long, score string, passages int, secrets int, key int"
PASSAGE, OWN = prose(70, 1), prose(200, 2)

# The password and the corrupted texts are synthetic test data.
PLANTED_TEXTS = {
    100: f"{prose(100, 3)} {PASSAGE}",
    101: f"{prose(100, 3)} {PASSAGE} more",
    102: f"{OWN} {PASSAGE}",
    103: PASSAGE,
    104: f"{prose(90, 4)} password=hunter22",
    105: prose(80, 5).replace(" ", "$$$ "),
    106: None,
    107: "",
    None: prose(30_000, 6),
}
LABELLED_TEXTS = {
    i: prose(40 + i, 10 + i).replace(" ", " " if i % 2 else "$$$ ") for i in range(60)
}
EXPECTED_TEXTS = {
    **{i: text for i, text in LABELLED_TEXTS.items() if i % 2},
    **{i: PLANTED_TEXTS[i] for i in (100, 106, 107, None)},
    102: f"{OWN} ",
    104: f"{prose(90, 4)} password=[REDACTED]",
}


def make_document_rows(texts_by_id: dict) -> list[tuple]:
    return [
        (doc_id, text, None if text is None else len(text), "s", 1, None, 3)
        for doc_id, text in texts_by_id.items()
    ]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = make_document_rows(LABELLED_TEXTS | PLANTED_TEXTS)
    spark.createDataFrame([*rows, rows[1]], DOCS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [*((i, i % 2) for i in LABELLED_TEXTS), (106, 1), (107, 1)]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def fail_first_attempt(docs: DataFrame) -> DataFrame:
    """Inject a failure at the end of the first attempt of every task that reads ``docs``."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return docs.mapInArrow(fail_once, docs.schema)


def test_cleaning_stages_tolerate_task_retries_and_column_collisions(spark, corpus_dir):
    docs = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = as_table(stage(spark, fail_first_attempt(docs), corpus_dir))
        assert docs.dtypes == input_df.dtypes
    assert sorted(map(tuple, docs.collect()), key=repr) == sorted(
        make_document_rows(EXPECTED_TEXTS), key=repr
    )


def test_run_packs_cleaned_texts_and_deletes_intermediate_results(spark, corpus_dir):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    expected_df = queries.build_checksummed_pieces(
        spark.createDataFrame(make_document_rows(EXPECTED_TEXTS), DOCS_SCHEMA)
    )
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected_df)
    checkpoint_entries = HadoopPath(spark, get_checkpoint_dir(spark)).listing()
    assert not any(name.startswith("steps") for name in checkpoint_entries)


def test_all_stages_handle_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, spark.createDataFrame([], DOCS_SCHEMA), corpus_dir).collect()
            == []
        )
