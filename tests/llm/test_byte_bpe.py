"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken

from tests.llm.texts import EDGE_CASE_TEXTS, collect_column, make_documents_df, table
from tillwatch.llm import byte_bpe, queries
from tillwatch.llm.batches import get_bytes_and_offsets
from tillwatch.llm.corpus import get_tokenizer_path
from tillwatch.llm.memo import GenerationalCache
from tillwatch.llm.perfect_hash import PerfectHash
from tillwatch.llm.words import hash_byte_ranges


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return byte_bpe.read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("n_keys", [1, 2, 3, 17, 50_256])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(ranks, n_keys):
    keys = list(ranks)[:n_keys]
    perfect_hash = PerfectHash(keys)
    assert sorted(
        perfect_hash.slots(hash_byte_ranges(*get_bytes_and_offsets(perfect_hash.keys)))
    ) == list(range(n_keys))
    lookup_keys = pa.array([*keys, b"", b"no such token", b"\0\0\0"])
    assert perfect_hash.find(lookup_keys).tolist() == [*range(n_keys), -1, -1, -1]


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, expected_ids):
    rng = random.Random(1)
    alphabet = [
        *"aab the  \n\t\r'sl1٣é日ß!.\x1c\x85\u00a0\u2028\u0301",
        "😀",
        "<|endoftext|>",
    ]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(alphabet, k=60)) for _ in range(500)]
    texts += [
        "a" * 20_001,
        " " * 5_000 + "x",
        "".join(rng.choices("abcé ", k=1_200_000)),
    ]
    result = byte_bpe.decode(
        byte_bpe.encode(make_documents_df(spark, texts), ranks), ranks
    ).toArrow()
    assert result["token_ids"].to_pylist() == [expected_ids(text) for text in texts]
    assert result["decoded"].to_pylist() == [(text or "").encode() for text in texts]


def test_decode_handles_edge_case_token_ids(spark, ranks):
    rows = enumerate([[ranks[b"\xc3"]], [], None, [1, None], [-1], [len(ranks)]])
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    decoded_df = byte_bpe.decode(encoded_df, ranks)
    assert collect_column(decoded_df, "decoded") == [
        b"\xc3",
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(
    spark, ranks, expected_ids
):
    docs = table(spark, [(1, "so"), (1, "so"), (None, "so")]).selectExpr(
        "*", "'x' token_ids"
    )
    assert (
        collect_column(byte_bpe.encode(docs, ranks), "token_ids")
        == [expected_ids("so")] * 3
    )
    assert (
        byte_bpe.decode(byte_bpe.encode(table(spark, []), ranks), ranks).collect() == []
    )


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256"):
        byte_bpe.encode(table(spark, []), {b"a": 0})


def test_cache_evicts_only_words_not_recently_used():
    def compute_uppercase(words: list[bytes]) -> list[bytes]:
        cache_misses.extend(words)
        return [word.upper() for word in words]

    cache_misses = []
    cache = GenerationalCache(generation_bytes=300)
    for word in [b"a", b"b", b"c", b"d", b"e", b"f", b"a"]:
        assert cache.get_all([b"often", word], compute_uppercase) == [
            b"OFTEN",
            word.upper(),
        ]
    assert (cache_misses.count(b"often"), cache_misses.count(b"a")) == (1, 2)


def test_query_hashes_token_ids_and_decoded_text(spark, small_dir, expected_ids):
    texts = collect_column(spark.read.parquet(f"{small_dir}/documents.parquet"), "text")
    result = (
        queries.token_round_trip(spark, small_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    serialized_ids = [",".join(map(str, expected_ids(text))) for text in texts]
    assert result["ids_sha256"] == [
        hashlib.sha256(x.encode()).hexdigest() for x in serialized_ids
    ]
    assert result["decoded_sha256"] == [
        hashlib.sha256(x.encode()).hexdigest() for x in texts
    ]
