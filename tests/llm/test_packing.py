"""Tests for tokenization (parity with ``tokenizers``) and packing (limits and round trips)."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    prose,
    table,
)
from tillwatch.llm import queries
from tillwatch.llm.corpus import get_tokenizer_path
from tillwatch.llm.packing import (
    FitStrategy,
    SequenceLimits,
    assemble_sequences,
    best_fit,
    pack,
)
from tillwatch.llm.tokens import tokenize_into_chunks

WORD_BPE = "word_bpe_49k.json"


def build_expected_pieces(
    texts: list[str | None], chunk_size: int, tokenizer_name: str = WORD_BPE
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    chunks = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), chunk_size):
            chunk = ids[start : start + chunk_size]
            chunks.append(
                (doc_id, start // chunk_size, start, len(chunk), chunk.tobytes())
            )
    return chunks


def assert_within_limits(packed_pdf, limits: SequenceLimits) -> None:
    for _, chunks in packed_pdf.sort_values(["offset", "length"]).groupby(
        "sequence_id"
    ):
        assert (
            chunks.offset.tolist() == (chunks.length.cumsum() - chunks.length).tolist()
        )
        load = [chunks.length.sum(), len(chunks), (chunks.length**2).sum()]
        assert (load <= limits.capacity).all()


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    rng = random.Random(1)
    alphabet = [*"aab  \n\t\x0b\x1c\x85\u00a0'sΣİ1é\u0301日!=\u0338", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(alphabet, k=50)) for _ in range(300)]
    texts += ["a\x01b \x01", "a " * 63, "a " * 64, prose(30_000, 2)]
    chunks_df = tokenize_into_chunks(
        make_documents_df(spark, texts), get_tokenizer_path(name), max_tokens=64
    )
    assert sorted(map(tuple, chunks_df.collect())) == build_expected_pieces(
        texts, 64, name
    )


@pytest.mark.parametrize("fit", FitStrategy)
def test_best_fit_picks_lowest_cost_sequence_within_all_limits(fit):
    limits = SequenceLimits(
        tokens=128, pieces=4, attention=8192, weights=(1.0, 0.5, 2.0)
    )
    lengths = np.random.default_rng(1).integers(1, 90, 400)
    loads, expected = [], []
    for length in lengths:
        demand = np.array([length, 1, length**2]) / limits.capacity
        costs = {
            sequence_id: (
                (1 - load - demand) ** 2
                if fit is FitStrategy.RESIDUAL_NORM
                else -demand * load
            )
            for sequence_id, load in enumerate(loads)
            if (load + demand <= 1).all()
        }
        expected.append(
            min(costs, key=lambda n: costs[n] @ limits.weights, default=len(loads))
        )
        loads += [] if costs else [np.zeros(3)]
        loads[expected[-1]] += demand
    assert best_fit(lengths, limits, fit)[0].tolist() == expected


def test_sharded_packing_respects_limits_with_skewed_input(spark, no_broadcast):
    rng = random.Random(2)
    limits = SequenceLimits(tokens=100, pieces=5, attention=6400)
    rows = [(7, 10)] * 1000 + [(i, rng.randint(1, 80)) for i in range(2000)]
    rows += [(None, 5), (1, None), (2, -1), (3, 81)]
    chunks_df = spark.createDataFrame(rows, "doc_id long, length long")
    colliding_df = chunks_df.selectExpr("*", "1 shard", "2 serial", "'x' offset")
    packed_pdf = pack(colliding_df, limits, pieces_per_shard=700).toPandas()
    assert (
        len(packed_pdf) == len(rows)
        and set(packed_pdf.shard) == {1}
        and set(packed_pdf.serial) == {2}
    )
    assert sorted(packed_pdf.doc_id[packed_pdf.sequence_id.isna()]) == [1, 2, 3]
    assert_within_limits(packed_pdf, limits)


def test_sequences_unpack_to_original_documents(spark):
    rows = [(1, "one two"), (1, "one two"), (None, None), (3, "one " * 5)]
    chunks_df = tokenize_into_chunks(
        table(spark, rows).selectExpr("*", "1 ids"), get_tokenizer_path(WORD_BPE), 8
    )
    unpacked = [
        (doc_id, row.token_ids[4 * (end - length) : 4 * end])
        for row in assemble_sequences(
            pack(chunks_df, SequenceLimits(tokens=8))
        ).collect()
        for doc_id, length, end in zip(row.doc_ids, row.lengths, np.cumsum(row.lengths))
    ]
    expected_ids = [
        chunk[-1] for chunk in build_expected_pieces([text for _, text in rows], 8)
    ]
    assert sorted(unpacked, key=repr) == sorted(
        zip([1, 1, None, 3], expected_ids), key=repr
    )


def test_handles_empty_input(spark):
    assert pack(queries.build_checksummed_pieces(table(spark, []))).collect() == []


def test_query_produces_near_optimal_sequence_count(spark, sample_dir):
    texts = collect_column(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "text"
    )
    packed_pdf = queries.packed_sequences(spark, sample_dir).toPandas()
    actual = packed_pdf[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(
        index=False
    )
    expected = [
        (*chunk[:-1], zlib.crc32(chunk[-1]))
        for chunk in build_expected_pieces(texts, 2048)
    ]
    assert sorted(actual) == expected
    assert_within_limits(packed_pdf, SequenceLimits())
    assert packed_pdf.sequence_id.nunique() <= 1.005 * math.ceil(
        packed_pdf.length.sum() / 2048
    )
