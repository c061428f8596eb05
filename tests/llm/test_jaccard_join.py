"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    prose,
    split_words,
    table,
    words,
)
from tillwatch.llm import queries
from tillwatch.llm.components import find_connected_components
from tillwatch.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tillwatch.llm.steps import stored_steps
from tillwatch.llm.voronoi import TaskSizeLimits, similarity_join_regions


def shingles(text: str | None, size: int) -> set:
    tokens = split_words(text)
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def find_component_roots(n_nodes: int, edges) -> list[int]:
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = (
            roots if low == high else [low if root == high else root for root in roots]
        )
    return roots


def brute_force_components(shingle_sets: list[set], threshold_pct: int) -> list[int]:
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = (
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    )
    return find_component_roots(len(shingle_sets), edges)


def test_groups_match_brute_force_for_chains_templates_duplicates_and_edge_cases(
    spark, no_broadcast
):
    source, template = words(400, 1), words(90, 2)
    chain = [source[start : start + 60] for start in range(0, 120, 4)]
    variants = [apply_random_edits(template, 1 + seed % 4, seed) for seed in range(150)]
    small_vocab_docs = [words(2 + seed % 9, seed, vocabulary=2) for seed in range(100)]
    texts = [
        " ".join(tokens)
        for tokens in [*chain, *variants, *small_vocab_docs, *[template] * 120]
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b\tC", "a B c", "É", "é"]
    random.Random(3).shuffle(texts)

    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), 4, 0.85, task=TaskSizeLimits(members=48)
    )
    shingle_sets = [shingles(text, 4) for text in texts]
    expected = list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            brute_force_components(shingle_sets, 85),
        )
    )
    assert sorted(map(tuple, groups_df.drop("copy_of").collect())) == expected


@pytest.mark.parametrize(
    "task", [TaskSizeLimits(members=1000), TaskSizeLimits(members=150)]
)
def test_windows_preserve_edges_across_voronoi_cells(spark, task):
    """Use integer ranges with varying overlap to force recursive region splits."""
    rng = random.Random(4)
    shingle_sets = [
        set(range(rng.randrange(150), 250 + rng.randrange(150))) for _ in range(600)
    ]
    rows = [
        (node, sorted(shingle_set), len(shingle_set))
        for node, shingle_set in enumerate(shingle_sets)
    ]
    nodes_df = spark.createDataFrame(
        rows, "node long, shingles array<long>, n_shingles long"
    )
    members_df = nodes_df.selectExpr("0L region", "node", "n_shingles", "0L n_unshared")
    with stored_steps(spark) as materialize:
        edges_df = similarity_join_regions(
            members_df,
            nodes_df.drop("n_shingles"),
            Fraction(98, 100),
            task,
            materialize,
        )
        roots = find_component_roots(len(shingle_sets), edges_df.collect())
    assert roots == brute_force_components(shingle_sets, 98)
    assert 50 < len(set(roots)) < 550


def test_returns_all_similar_pairs_of_distinct_sets_with_similarity(spark):
    variants = [
        " ".join(apply_random_edits(words(90, 1), 1 + seed % 3, seed))
        for seed in range(80)
    ]
    indexed_sets = enumerate(shingles(text, 5) for text in variants)
    pairs = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(indexed_sets, 2)
    ]
    result_df = find_similar_pairs(
        make_documents_df(spark, variants * 2), task=TaskSizeLimits(members=32)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        pair for pair in pairs if pair[2] >= 0.8
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_doc = words(150_000, 1)
    short_doc = words(10, 2)
    texts = [
        short_doc,
        short_doc[:8],
        short_doc[3:],
        long_doc,
        apply_random_edits(long_doc, 500, 3),
        long_doc[:100_000] + words(50_000, 4),
    ]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, map(" ".join, texts)), 1, 0.8
    )
    assert [row.component_id for row in sorted(groups_df.collect())] == [
        0,
        0,
        2,
        3,
        3,
        5,
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids_and_column_collisions(
    spark,
):
    text_a, text_b, text_c = (prose(80, seed) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, f"{text_a} more"),
        (5, text_b),
        (None, text_c),
    ]
    docs = table(spark, [*rows, (8, None), (9, "")]).selectExpr(
        "*", "1 key", "2 first", "3 node"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(5, text_a), (5, text_b), (None, text_c), (8, None), (9, "")]
    assert sorted((row[:2] for row in deduped_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(5).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((99, node) for node in range(50, 60)),
        (7, 7),
    ]
    with stored_steps(spark) as materialize:
        roots_df = find_connected_components(
            spark.createDataFrame(edges, "node long, other long"), materialize
        )
        sizes = dict(roots_df.groupBy("root").agg(F.count("node")).collect())
    assert sizes == {0: 40, 50: 11}


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.DUPLICATE_GROUPS_SQL, sample_dir)
    assert_same_rows(queries.duplicate_groups(spark, sample_dir), expected)
