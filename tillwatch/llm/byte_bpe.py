"""Shuffle-free byte-level BPE encoding and decoding, using a file of token ranks.

A regex splits each text into pre-tokens. Those already in the vocabulary are looked up with a
minimal perfect hash. The rest are merged from their bytes, using a heap over a linked list.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import (
    get_bytes_and_offsets,
    chunked_udf,
    concat_segments,
    segments_to_lists,
    lengths_to_offsets,
    cache_per_worker,
)
from tillwatch.llm.corpus import sanitize_text
from tillwatch.llm.memo import GenerationalCache
from tillwatch.llm.perfect_hash import PerfectHash

# Standard pre-tokenization pattern: English contractions; letters, digits or symbols with an
# optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

CHUNK_BYTES = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` vocabulary file, which has one Base64 token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add a ``token_ids`` column, without special tokens. Only the vocabulary is broadcast.

    The lowest-ranked pair is merged first, with ties going to the leftmost. A pre-token of n bytes
    takes O(n log n) time, however long it is. Null and empty texts produce an empty array.
    Duplicate rows are preserved and get the same ids.
    """
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
    get_encoder = cache_per_worker(
        docs.sparkSession, dict(ranks), lambda vocabulary: _Encoder(vocabulary, pattern)
    )

    def encode_chunk(texts: pa.Array) -> pa.Array:
        return get_encoder().encode(texts)

    encode_udf = chunked_udf(encode_chunk, "array<int>", CHUNK_BYTES)
    return docs.withColumn("token_ids", encode_udf(sanitize_text(text_column)))


def decode(
    docs: DataFrame, ranks: Mapping[bytes, int], ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column of concatenated token bytes, which may end mid-character.

    A null or empty array decodes to empty bytes. A null or unknown id makes the row's result null.
    """

    def build_token_table(vocabulary: dict[bytes, int]) -> pa.Array:
        tokens = {rank: token for token, rank in vocabulary.items()}
        return pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )

    get_token_table = cache_per_worker(
        docs.sparkSession, dict(ranks), build_token_table
    )

    def decode_chunk(id_lists: pa.Array) -> pa.Array:
        tokens = get_token_table()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return concat_segments(tokens.take(masked_ids), lengths_to_offsets(lengths))

    return docs.withColumn(
        "decoded", chunked_udf(decode_chunk, "binary")(F.col(ids_column))
    )


def merge_bytes(pretoken: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to one pre-token and return its token ids.

    The parts form a doubly linked list indexed by start offset. Each heap entry packs an adjacent
    pair's rank and start into one integer. An entry is skipped as stale if the pair at that start
    has changed rank since it was pushed.
    """
    size, get_rank = len(pretoken), ranks.get
    next_start = array("i", range(1, size + 2))
    prev_start = array("i", range(-1, size))
    pair_ranks = [get_rank(pretoken[i : i + 2]) for i in range(size - 1)] + [None]
    heap = [
        rank * size + start for start, rank in enumerate(pair_ranks) if rank is not None
    ]
    heapify(heap)
    while heap:
        rank, start = divmod(heappop(heap), size)
        if pair_ranks[start] != rank:
            continue
        middle = next_start[start]
        end = next_start[middle]
        next_start[start], prev_start[end], pair_ranks[middle] = end, start, None
        pair_ranks[start] = rank = (
            get_rank(pretoken[start : next_start[end]]) if end < size else None
        )
        if rank is not None:
            heappush(heap, rank * size + start)
        if (left_start := prev_start[start]) >= 0:
            pair_ranks[left_start] = rank = get_rank(pretoken[left_start:end])
            if rank is not None:
                heappush(heap, rank * size + left_start)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[pretoken[start : next_start[start]]])
        start = next_start[start]
    return ids


class _Encoder:
    """Encodes chunks of texts, resolving each distinct pre-token once per chunk."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._split = regex.compile(pattern).findall
        self._whole_tokens = PerfectHash(list(ranks))
        self._whole_ids = pa.array(
            [array("i", [rank]).tobytes() for rank in ranks.values()]
        )
        self._ranks = ranks
        self._merged = GenerationalCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        split_texts = [self._split(text) for text in texts.to_pylist()]
        pretokens = pa.array(
            list(chain.from_iterable(split_texts)), pa.binary()
        ).dictionary_encode()

        lookup_indices = self._whole_tokens.find(pretokens.dictionary)
        oov_indices = np.flatnonzero(lookup_indices < 0)
        oov_pretokens = pretokens.dictionary.take(oov_indices).to_numpy(False).tolist()
        merged_ids = self._merged.get_all(oov_pretokens, self._merge_all)
        lookup_indices[oov_indices] = len(self._whole_ids) + np.arange(len(oov_indices))
        packed_ids = pa.concat_arrays(
            [self._whole_ids, pa.array(merged_ids, pa.binary())]
        )

        data, offsets = get_bytes_and_offsets(
            packed_ids.take(lookup_indices[pretokens.indices.to_numpy()])
        )
        ids = data.view(np.int32)
        return segments_to_lists(
            ids,
            offsets[lengths_to_offsets([len(parts) for parts in split_texts])]
            // ids.itemsize,
        )

    def _merge_all(self, pretokens: list[bytes]) -> list[bytes]:
        return [
            array("i", merge_bytes(pretoken, self._ranks)).tobytes()
            for pretoken in pretokens
        ]
