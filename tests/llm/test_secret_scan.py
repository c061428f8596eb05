"""Tests for secret scanning against pure-Python regex and entropy reference implementations."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.compare import get_executed_plan
from tests.llm.texts import EDGE_CASE_TEXTS, collect_column, make_documents_df, table
from tillwatch.llm import queries, secret_scan
from tillwatch.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    redact,
    with_secrets,
)

# All credentials in this file are fake test data.
HEX_SECRET = "3fa94c07be21d85f60c7a1e39b4d82f5"
BASE64_SECRET = "q7Zp2Lx9Vb4Kd8Wm1Rt6Yc3Hn5Gf0Js"
TEXTS = [
    f'𝄞é token = "{HEX_SECRET}" and PassWord\':  abcdef',
    "token=short secret=token = abcdefg api_key:123456 APIKEY=12345",
    "AKIA" + "Q" * 15 + " AKIAAKIA" + "Z7" * 8 + " " + "a" * 23 + " " + "0" * 24,
    "toKen=abcdefgh to\u212aen=abcdefgh \u017fecret=abcdefgh",
    f"{'a' * 200}{BASE64_SECRET}{'b' * 200} {HEX_SECRET.upper()}",
    f"sha256-{BASE64_SECRET} {BASE64_SECRET}EXAMPLE 123e4567-e89b-42d3-a456-fc6614174d09",
    "TheQuickBrownFoxJumpsOverDog",
    *EDGE_CASE_TEXTS,
]


def reference_pattern_spans(text: str, whole: bool = False) -> list[tuple]:
    assign_regex = (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    )
    assign_regex += "([A-Za-z0-9+/_.=-]+)"
    patterns = [
        ("assign", f"(?ai){assign_regex}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
    ]
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, regex, group, min_length in [*patterns, ("hex", "[0-9a-f]+", 0, 24)]
        for match in re.finditer(regex, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_peak_entropy(run: str, window: int) -> float:
    window_counts = (
        Counter(run[i : i + window]).values() for i in range(len(run) - window + 1)
    )
    return max(
        -sum(n / window * math.log2(n / window) for n in counts)
        for counts in window_counts
    )


def reference_all_spans(text: str) -> list[tuple]:
    allow_patterns = [
        pattern.replace(r"\p{XDigit}", "[0-9a-fA-F]") for pattern in ALLOW_LIST
    ]
    entropy_spans = [
        (char_class.kind, *run.span())
        for char_class in CHARACTER_CLASSES
        for run in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text
        )
        if reference_peak_entropy(run[0], char_class.window)
        >= char_class.min_bits - 1e-9
        and not any(re.search(pattern, run[0]) for pattern in allow_patterns)
    ]
    return sorted(
        reference_pattern_spans(text) + entropy_spans, key=lambda span: span[1]
    )


def collect_secret_spans(docs, **kwargs) -> list[list[tuple]]:
    rows = collect_column(with_secrets(docs, **kwargs), "secrets")
    return [[tuple(span.values()) for span in spans] for spans in rows]


def test_spans_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        *'=: "é𝄞\n',
        "token",
        "AKIA",
        HEX_SECRET[:13],
        BASE64_SECRET[:17],
        "ABC123XYZ9",
    ]
    texts = TEXTS + ["".join(rng.choices(parts, k=40)) for _ in range(200)]
    assert collect_secret_spans(make_documents_df(spark, texts)) == [
        reference_all_spans(text or "") for text in texts
    ]


def test_sliding_window_peak_entropy_matches_reference(spark):
    rng = random.Random(2)
    char_class = CHARACTER_CLASSES[1]
    runs = [
        "".join(rng.choices(char_class.alphabet[:n], k=24 + 3 * n))
        for n in range(1, 60, 4)
    ]
    entropy = secret_scan.peak_entropy(F.col("text"), char_class)
    actual = collect_column(
        make_documents_df(spark, [*runs, "short"]).withColumn("bits", entropy), "bits"
    )
    assert actual == pytest.approx(
        [*(reference_peak_entropy(run, 24) for run in runs), None], abs=1e-9
    )


@pytest.mark.parametrize("window", [7, 127, 128])
def test_full_counter_does_not_overflow_into_adjacent_counter(spark, window):
    char_class = replace(CHARACTER_CLASSES[0], window=window)
    runs = [char * (window + 2) + "0" for char in char_class.alphabet]
    entropy = secret_scan.peak_entropy(F.col("text"), char_class)
    actual = collect_column(
        make_documents_df(spark, runs).withColumn("bits", entropy), "bits"
    )
    assert actual == pytest.approx(
        [reference_peak_entropy(run, window) for run in runs], abs=1e-9
    )


def test_peak_entropy_stops_at_first_window_reaching_threshold(spark):
    run = "a" * 30 + BASE64_SECRET
    expected = next(
        bits
        for end in range(24, 60)
        if (bits := reference_peak_entropy(run[:end], 24)) >= 2
    )
    entropy = secret_scan.peak_entropy(F.col("text"), CHARACTER_CLASSES[1], enough=2)
    assert make_documents_df(spark, [run]).select(entropy).first()[0] == pytest.approx(
        expected, abs=1e-9
    )


def test_allow_list_suppresses_entropy_spans_but_not_pattern_spans(spark):
    docs = make_documents_df(spark, [f"{BASE64_SECRET} {HEX_SECRET}"])
    (unfiltered,) = collect_secret_spans(docs, allow_list=[])
    assert [span[0] for span in unfiltered] == ["entropy_base64", "hex", "entropy_hex"]
    assert collect_secret_spans(docs, allow_list=["^q7Z", "f5$"]) == [[("hex", 32, 64)]]


def test_scans_long_text_without_truncation(spark):
    text = "secret=abcdef é " * 20_000 + "g" * 50_000 + BASE64_SECRET
    (spans,) = collect_secret_spans(make_documents_df(spark, [text]))
    assert spans == [
        *reference_pattern_spans(text),
        ("entropy_base64", 320_000, len(text)),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_clean_text(spark):
    texts = [TEXTS[0], f"{HEX_SECRET} x {HEX_SECRET}", *EDGE_CASE_TEXTS]
    assert collect_column(
        redact(with_secrets(make_documents_df(spark, texts)), mark="#"), "text"
    ) == [
        '𝄞é token = "#" and PassWord\':  #',
        "# x #",
        *EDGE_CASE_TEXTS,
    ]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    docs = table(
        spark, [(1, HEX_SECRET), (1, HEX_SECRET), (None, HEX_SECRET)]
    ).selectExpr("*", "1 secrets", "2 kind")
    assert collect_secret_spans(docs) == [reference_all_spans(HEX_SECRET)] * 3
    assert with_secrets(docs).columns == docs.columns
    assert collect_secret_spans(table(spark, [])) == []


def test_query_hashes_pattern_spans_without_python_udf_or_shuffle(spark, sample_dir):
    result = queries.secret_spans(spark, sample_dir)
    texts = collect_column(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "text"
    )
    matches = [reference_pattern_spans(text, whole=True) for text in texts]
    serialized = [
        ",".join("{}:{}:{}".format(*span) for span in spans) for spans in matches
    ]
    assert any(serialized)
    assert collect_column(result, "base_sha256") == [
        hashlib.sha256(x.encode()).hexdigest() for x in serialized
    ]
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    docs = make_documents_df(spark, [f'𝄞 token = "{"0" * 24}" secret=short'])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    row = queries.secret_spans(spark, str(tmp_path)).first()
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 0, 1)
    assert row.spans == "assign:2:35,hex:11:35"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
