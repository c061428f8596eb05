"""Tests for passage deduplication, checked against brute force and hand-written cases."""

from __future__ import annotations

import random
import re
import statistics

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    prose,
    split_words,
    table,
    words,
)
from tillwatch.llm import passages, queries
from tillwatch.llm.compact_windows import compute_band_signatures, find_compact_windows
from tillwatch.llm.passages import (
    MatchSettings,
    remove_passages,
    with_repeated_passages,
)
from tillwatch.llm.words import TokenizedTexts, splitmix64


def brute_force_dedup_words(texts: list[str], min_words: int) -> list[list[bytes]]:
    """Return each text's words, minus any n-gram of ``min_words`` words seen in an earlier text."""
    seen, deduped = set(), []
    for tokens in map(split_words, texts):
        ngrams = [
            tuple(tokens[i : i + min_words]) for i in range(len(tokens) - min_words + 1)
        ]
        duplicate_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(min_words)
        }
        deduped.append(
            [word for i, word in enumerate(tokens) if i not in duplicate_positions]
        )
        seen.update(ngrams)
    return deduped


def test_compact_windows_match_cartesian_tree_nodes_of_at_least_min_width():
    hashes = splitmix64(np.arange(500))

    def build_tree_nodes(left: int, right: int) -> list[list[int]]:
        if right - left < 7:
            return []
        min_index = left + int(hashes[left:right].argmin())
        return [
            *build_tree_nodes(left, min_index),
            [left, min_index, right],
            *build_tree_nodes(min_index + 1, right),
        ]

    windows = find_compact_windows(
        hashes, np.array([0, 203, 210]), np.array([200, 206, 500]), 7
    )
    assert windows.T.tolist() == build_tree_nodes(0, 200) + build_tree_nodes(210, 500)


def test_signatures_match_iff_all_minhashes_match():
    shingles = splitmix64(np.random.default_rng(1).integers(0, 60, 2000))
    runs = compute_band_signatures(
        shingles, np.array([0]), np.array([2000]), 9, range(3)
    )
    signatures = np.repeat(runs[0], runs[2] - runs[1] + 1).tolist()
    minhashes = [
        tuple(
            splitmix64(shingles[i : i + 9] ^ seed).min()
            for seed in splitmix64(np.arange(3))
        )
        for i in range(1992)
    ]
    distinct_pairs = set(zip(signatures, minhashes, strict=True))
    assert len(distinct_pairs) == len(set(signatures)) == len(set(minhashes))


def test_finds_all_exact_duplicates_when_most_signatures_collide(spark, no_broadcast):
    rng = random.Random(1)
    lines = [" ".join(words(rng.randrange(3, 12), seed)) for seed in range(25)]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(300)]
    settings = MatchSettings(min_words=20, shingle_words=3, similarity=1.0)
    cleaned_df = remove_passages(
        with_repeated_passages(make_documents_df(spark, texts), settings)
    )
    assert list(
        map(split_words, collect_column(cleaned_df, "text"))
    ) == brute_force_dedup_words(texts, 20)


def test_removes_near_duplicates_and_keeps_short_or_dissimilar_passages(spark):
    source = words(300, 0)
    similar, dissimilar = list(source), list(source)
    similar[100], similar[200:201] = "changed", []
    dissimilar[::12] = ["other"] * 25
    unique = [prose(60, seed) for seed in range(1, 8)]
    texts = [
        " ".join(source),
        f"{unique[0]} {' '.join(similar)}\n{unique[1]}",
        " ".join(dissimilar),
        f"{unique[2]} {' '.join(source[:49])} {unique[3]}",
        f"{unique[4]} {'  '.join(source[7:57]).replace('w', 'W')} {unique[5]}",
        f"{unique[6]} {unique[6]}",
    ]
    cleaned_df = remove_passages(
        with_repeated_passages(make_documents_df(spark, texts))
    )
    result = cleaned_df.toArrow().sort_by("doc_id")
    assert result["text"].to_pylist() == [
        texts[0],
        f"{unique[0]} \n{unique[1]}",
        texts[2],
        texts[3],
        f"{unique[4]}  {unique[5]}",
        texts[5],
    ]
    (passage,) = result["passages"][1].as_py()
    assert texts[1].encode()[passage["start"] : passage["end"]].decode() == " ".join(
        similar
    )
    assert passage["source_id"] == 0


@pytest.mark.parametrize(
    ("length", "edit", "new"),
    [
        (100, slice(49, 51), ["name", "date"]),
        (52, slice(2, 3), ["changed"]),
        (52, slice(49, 50), ["changed"]),
        (52, slice(1, 3), ["name", "date"]),
        (52, slice(2, 3), []),
    ],
)
def test_removes_entire_near_duplicate_without_fifty_word_exact_match(
    spark, length, edit, new
):
    source = words(length, 0)
    similar = words(length, 0)
    similar[edit] = new
    unique = [prose(70, seed) for seed in range(1, 5)]
    texts = [
        f"{unique[0]} {' '.join(source)} {unique[1]}",
        f"{unique[2]} {' '.join(similar)} {unique[3]}",
    ]
    cleaned_df = remove_passages(
        with_repeated_passages(make_documents_df(spark, texts))
    )
    assert collect_column(cleaned_df, "text") == [texts[0], f"{unique[2]}  {unique[3]}"]


def test_keeps_unique_passage_between_two_duplicates(spark):
    left = prose(600, 1)
    right = prose(600, 2)
    unique = prose(50, 3)
    texts = [f"{left} {right}", f"{left} {unique} {right}"]
    cleaned_df = remove_passages(
        with_repeated_passages(make_documents_df(spark, texts))
    )
    assert collect_column(cleaned_df, "text") == [texts[0], f" {unique} "]


@pytest.mark.parametrize("n_in_share", [None, 2])
def test_finds_near_duplicate_when_earlier_documents_share_its_signature(
    spark, monkeypatch, n_in_share
):
    def compute_signature(tokens: list[str]) -> int:
        shingles = TokenizedTexts.of(pa.array([" ".join(tokens)])).shingles(5)
        return compute_band_signatures(
            shingles, np.array([0]), np.array([46]), 46, range(2)
        )[0][0]

    variants = [words(35, 0) + words(15, seed) for seed in range(1, 100)]
    common_signature = statistics.mode(map(compute_signature, variants))
    pairs = [
        (variant, [*variant[:42], "changed", *variant[43:]]) for variant in variants
    ]
    pairs = [
        pair
        for pair in pairs
        if set(map(compute_signature, pair)) == {common_signature}
    ][:6]
    sources, copies = (
        [" ".join(tokens) for tokens in side] for side in zip(*pairs, strict=True)
    )
    if n_in_share:
        monkeypatch.setattr(passages, "SHARE_PLACES", n_in_share)
    annotated_df = with_repeated_passages(
        make_documents_df(spark, sources + copies), MatchSettings(bands=1)
    )
    assert collect_column(remove_passages(annotated_df), "text") == sources + [""] * 6


def test_near_duplicate_precision_and_recall_with_frequent_lines(spark):
    def build_shingles(tokens: list[str]) -> set[tuple]:
        return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}

    texts = [words(35, seed % 5) + words(15, seed) for seed in range(10, 310)]
    texts += [[*text[:42], "changed", *text[43:]] for text in texts]
    shingle_sets = list(map(build_shingles, texts))
    duplicate_ids = {
        i
        for i, a in enumerate(shingle_sets)
        if any(len(a & b) / len(a | b) >= 0.8 for b in shingle_sets[:i])
    }
    cleaned_df = remove_passages(
        with_repeated_passages(make_documents_df(spark, map(" ".join, texts)))
    )
    modified_ids = {
        i
        for i, text in enumerate(collect_column(cleaned_df, "text"))
        if text.split() != texts[i]
    }
    assert modified_ids <= duplicate_ids
    assert len(modified_ids) >= 0.9 * len(duplicate_ids) > 0


def test_handles_edge_case_rows_long_texts_and_high_frequency_passage(
    spark, no_broadcast
):
    shared = prose(70, 1)
    long_text = prose(120_000, 2)
    skewed_rows = [(100 + i, f"{prose(10, 10 + i)} {shared}") for i in range(400)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, shared),
        (10, shared),
        (None, shared),
        (11, long_text),
    ]
    rows += [
        (12, f"new {long_text}"),
        (13, "a " * 200_000),
        (14, shared),
        (14, shared),
        *skewed_rows,
    ]
    docs = table(spark, rows).selectExpr(
        "*", "1 key", "2 passages", "3 start", "4 text_hash"
    )
    result_df = remove_passages(with_repeated_passages(docs)).select(
        "doc_id", "text", "key", "start"
    )
    modified_texts = {
        12: "new ",
        13: " ",
        14: "",
        **{i: text.removesuffix(shared) for i, text in skewed_rows},
    }
    expected = [(i, modified_texts.get(i, text), 1, 3) for i, text in rows]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_handles_empty_input(spark):
    assert remove_passages(with_repeated_passages(table(spark, []))).collect() == []


def test_query_removes_all_exact_duplicates_and_leaves_clean_documents_unchanged(
    spark, sample_dir
):
    texts = collect_column(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "text"
    )
    cleaned_texts = collect_column(
        queries.deduplicated_passages(spark, sample_dir), "text"
    )
    upper_bounds = brute_force_dedup_words(texts, 50)
    lower_bounds = brute_force_dedup_words(texts, 20)
    assert cleaned_texts != texts
    for text, cleaned, upper, lower in zip(
        texts, cleaned_texts, upper_bounds, lower_bounds, strict=True
    ):
        assert len(split_words(cleaned)) <= len(upper)
        assert cleaned == text or len(lower) < len(re.findall(r"\S+", text))
