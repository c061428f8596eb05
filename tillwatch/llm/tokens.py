"""Encode text with a Hugging Face ``tokenizers`` file and split the ids into fixed-size chunks."""

from __future__ import annotations

import math
import os
import re
import string
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwatch.llm.batches import (
    get_bytes_and_offsets,
    chunked_udf,
    concat_segments,
    cache_per_worker,
)
from tillwatch.llm.corpus import sanitize_text
from tillwatch.llm.expressions import let
from tillwatch.llm.memo import GenerationalCache

TOKEN_ID_BYTES = 4
CHUNK_BYTES = 2 << 20

# Punctuation after a letter starts a new word, so "end" and "end." share the cache entry for "end".
PUNCTUATION = string.punctuation.replace("'", "").replace("_", "")
IS_PUNCTUATION = np.isin(np.arange(256), list(PUNCTUATION.encode()))
IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# Per-word encoding is enabled only if it produces the same ids as whole-text encoding on this text.
PROBE_TEXT = " One two  three\tfour\n\nfive\r\n6 it 's\x0bé\x0c " + " ".join(
    f"ab{s}c" for s in PUNCTUATION
)

# Tokenizers have a high per-text overhead, so words are batched into one text with a separator.
WORDS_PER_TEXT = 64
WORD_SEPARATOR = " \x01 "


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the ids into chunks of ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``token_ids`` (packed little-endian uint32). The last chunk holds the remainder.
    A null or empty text yields one chunk containing only ``end_id``. Every row produces chunks,
    even if its id is null or duplicated.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(docs.sparkSession, tokenizer_json, _CachingEncoder)

    def encode_texts(texts: pa.Array) -> pa.Array:
        return get_encoder().encode(texts)

    def split_into_chunks(ids: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(ids), F.lit(max_tokens * TOKEN_ID_BYTES))
        return F.transform(
            starts, lambda start: F.substring(ids, start, max_tokens * TOKEN_ID_BYTES)
        )

    ids = chunked_udf(encode_texts, "binary", CHUNK_BYTES)(sanitize_text(text_column))
    ids_with_eos = F.concat("ids", F.lit(end_id.to_bytes(TOKEN_ID_BYTES, "little")))
    return (
        docs.select(F.col(id_column).alias("doc_id"), ids.alias("ids"))
        .select(
            "doc_id",
            F.posexplode(let(ids_with_eos, split_into_chunks)).alias(
                "piece", "token_ids"
            ),
        )
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("long") * max_tokens).alias("start"),
            (F.length("token_ids") / TOKEN_ID_BYTES).cast("long").alias("length"),
            "token_ids",
        )
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches the ids of recent words if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer_json: str):
        # Default to a single thread, since Spark assigns the other cores to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = GenerationalCache()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._special_tokens = "|".join(
            map(re.escape, added_tokens or [WORD_SEPARATOR])
        )
        self._mark = self._ids(WORD_SEPARATOR)
        self._can_go_by_word = bool(self._mark) and (
            self._word_by_word(pa.array([PROBE_TEXT]))[0].as_py()
            == self._ids(PROBE_TEXT)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode ``texts`` as packed token ids.

        Texts containing a special token are encoded whole, since splitting could break the token.
        """
        if not self._can_go_by_word:
            return self._text_by_text(texts)
        has_special = pc.match_substring_regex(texts, self._special_tokens)
        whole_text_ids = self._text_by_text(texts.filter(has_special))
        return pc.replace_with_mask(
            self._word_by_word(texts), has_special, whole_text_ids
        )

    def _text_by_text(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._ids, texts.to_pylist()), pa.binary())

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(_pad_punctuation(texts))
        words = word_lists.flatten().dictionary_encode()
        ids_per_unique_word = self._words.get_all(
            words.dictionary.to_numpy(False).tolist(), self._word_ids
        )
        ids = pa.array(ids_per_unique_word, pa.binary()).take(words.indices)
        return concat_segments(ids, word_lists.offsets.to_numpy())

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        """Encode ``words`` in batches and yield the packed ids of each word.

        Falls back to one word at a time if the separator's id also appears within a word's ids.
        """
        for start in range(0, len(words), WORDS_PER_TEXT):
            batch = words[start : start + WORDS_PER_TEXT]
            parts = self._ids(WORD_SEPARATOR.join(batch)).split(self._mark)
            is_valid_split = (
                len(parts) == len(batch)
                and math.gcd(*map(len, parts)) % TOKEN_ID_BYTES == 0
            )
            yield from parts if is_valid_split else map(self._ids, batch)

    def _ids(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()


def _pad_punctuation(texts: pa.Array) -> pa.Array:
    data, offsets = get_bytes_and_offsets(texts)
    punct_positions = np.flatnonzero(IS_PUNCTUATION.take(data))
    insert_at = punct_positions[IS_LETTER[data[punct_positions - 1]]]
    padded_data = np.insert(data, insert_at, ord(" "))
    padded_offsets = offsets + np.searchsorted(insert_at, offsets)
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(padded_offsets), pa.py_buffer(padded_data)
    )
