"""Tests that syncmer fingerprints satisfy their definition and guarantees."""

from __future__ import annotations

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.compare import get_executed_plan
from tests.llm.texts import collect_column, make_documents_df, prose, table, words
from tillwatch.llm import syncmers
from tillwatch.llm.syncmers import compute_anchors, with_anchors


def collect_anchor_positions(docs, **kwargs) -> list[list[int]]:
    anchors_per_doc = collect_column(with_anchors(docs, **kwargs), "anchors")
    return [[anchor["position"] for anchor in anchors] for anchors in anchors_per_doc]


def measure_pairs(spark, pairs: list[tuple], compare_fn) -> list:
    df = spark.createDataFrame(pairs, "a string, b string")
    df = df.select(
        compute_anchors(F.col("a")).alias("a"), compute_anchors(F.col("b")).alias("b")
    )
    return [row[0] for row in df.select(compare_fn(F.col("a"), F.col("b"))).collect()]


@pytest.mark.parametrize("vocabulary", [3, 1000])
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, vocabulary):
    tokens = words(400, 1, vocabulary)
    smers_df = spark.createDataFrame(list(pairwise(tokens)), "a string, b string")
    hashes = [
        row[0] for row in smers_df.select(F.hash(F.hash("a"), F.hash("b"))).collect()
    ]
    expected = [
        i for i in range(393) if min(hashes[i : i + 7]) in (hashes[i], hashes[i + 6])
    ]
    assert collect_anchor_positions(make_documents_df(spark, [" ".join(tokens)])) == [
        expected
    ]


def test_anchors_cover_long_text_without_gaps(spark):
    (positions,) = collect_anchor_positions(
        make_documents_df(spark, [prose(100_000, 1)])
    )
    assert max(b - a for a, b in pairwise([-1, *positions, 100_000 - 7])) <= 6


def test_handles_short_blank_and_unspaced_texts(spark):
    docs = make_documents_df(
        spark,
        [
            None,
            "",
            " \n",
            "x",
            "a b c",
            "a " * 10,
            "日本語の文章を区切らずに書いた長い例です",
        ],
    )
    *simple_positions, unspaced_positions = collect_anchor_positions(docs)
    assert simple_positions == [[], [], [], [0], [0], [0, 1, 2]]
    assert len(unspaced_positions) > 1
    single_word_df = make_documents_df(spark, ["abcdefghijklmnopqrstuvw"])
    assert (
        len(
            collect_anchor_positions(single_word_df, tokens=syncmers.CHARACTER_PATTERN)[
                0
            ]
        )
        > 1
    )


def test_passage_anchors_are_context_independent(spark):
    passage = prose(100, 1)
    pair = (f"{prose(30, 2)} {passage} {prose(9, 3)}", f"{prose(7, 4)} {passage}")
    (passage_positions,) = collect_anchor_positions(make_documents_df(spark, [passage]))
    (matches,) = measure_pairs(spark, [pair], syncmers.matched_positions)
    assert list(map(tuple, matches)) == [
        (position + 30, position + 7) for position in passage_positions
    ]


def test_similarity_reflects_text_overlap(spark):
    a, b, c = (prose(600, seed) for seed in range(3))
    pairs = [(a, a), (None, ""), (f"{a} {b}", f"{b} {a}"), (f"{a} {b}", f"{a} {c}")]
    pairs += [(a, b), (a, None)]
    similarities = measure_pairs(spark, pairs, syncmers.likeness)
    assert similarities == [
        1,
        1,
        pytest.approx(0.98, abs=0.02),
        pytest.approx(1 / 3, abs=0.04),
        0,
        0,
    ]


def test_handles_duplicates_column_collisions_and_empty_input_with_native_plan(spark):
    text = prose(40, 1)
    docs = table(spark, [(1, text), (1, text), (None, text)]).selectExpr(
        "*", "1 anchors", "2 hash"
    )
    fingerprints_df = with_anchors(docs).select(
        syncmers.format_fingerprint(F.col("anchors"))
    )
    (fingerprint,) = {row[0] for row in fingerprints_df.collect()}
    assert re.fullmatch(r"\d+:[0-9A-F]{1,8}(,\d+:[0-9A-F]{1,8})+", fingerprint)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(fingerprints_df))
    assert collect_anchor_positions(table(spark, [])) == []
