"""Classify URLs using host and path allow/block lists and association rules mined from labelled URLs.

FP-growth finds the token itemsets that are frequent among blocked URLs. Those that rarely occur
in other URLs become rules, which are matched against every URL through an inverted index.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.association_rules import (
    COUNT_COLUMNS,
    PruningSettings,
    confidence,
    counts,
    mine_minimal_rules,
)
from tillwatch.llm.batches import (
    chunked_udf,
    segments_to_lists,
    lengths_to_offsets,
    get_segment_ids,
    cache_per_worker,
    get_segment_positions,
)
from tillwatch.llm.corpus import sanitize_text
from tillwatch.llm.steps import stored_steps
from tillwatch.session import as_table

# Captures the host, path and query string after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

RULE_SCHEMA = "tokens array<string>, support double, confidence double"
TOKENS_PER_CHUNK = 4096


@dataclass(frozen=True)
class UrlListEntry:
    """An allow or block ``verdict`` for a host and its subdomains, scoped to a path prefix."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Return the text between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the text after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct words and numbers, prefixed with their URL part, e.g. ``host:casino``."""

    def tokenize_part(name: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"\p{L}+|\p{N}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def find_longest_listing_match(
    host: Column, path: Column, listings: Sequence[UrlListEntry]
) -> Column:
    """Return the ``text`` and ``verdict`` of the longest matching list entry, or null if none match."""

    def precedence(entry: UrlListEntry) -> tuple[int, bool]:
        return len(entry.host + entry.path), entry.verdict == "block"

    def match_entry(entry: UrlListEntry) -> Column:
        host_matches = (host == entry.host) | host.endswith(f".{entry.host}")
        text = F.lit(entry.host + entry.path)
        verdict = F.lit(entry.verdict)
        result = F.struct(text.alias("text"), verdict.alias("verdict"))
        return F.when(host_matches & path.startswith(entry.path), result)

    no_match = F.lit(None).cast("struct<text: string, verdict: string>")
    return F.coalesce(
        *map(match_entry, sorted(listings, key=precedence, reverse=True)), no_match
    )


def mine_rules(
    labelled_df: DataFrame,
    url_column: str = "url",
    blocked_column: str = "blocked",
    min_support: float = 0.001,
    min_confidence: float = 0.9,
    min_count: int = 3,
    max_tokens: int = 4,
) -> DataFrame:
    """Mine rules that block URLs containing all their ``tokens``, with ``support`` and ``confidence``.

    The blocked URLs a rule matches must number at least ``min_count`` and make up at least
    ``min_support`` of all examples. Every such rule of up to ``max_tokens`` tokens is found,
    regardless of URL length, unless a proper subset of its tokens already meets ``min_confidence``.
    In multi-token rules, tokens that always co-occur are represented by the lexicographically
    smallest one. A rule's tokens are ordered rarest first.

    Rows with a null label are ignored, examples are deduplicated by URL and label, and empty input
    yields no rules.
    """
    examples_df = labelled_df.select(
        F.col(url_column).alias("url"),
        F.col(blocked_column).cast("boolean").alias("is_positive"),
    )
    examples_df = examples_df.where("is_positive IS NOT NULL").distinct()
    derived_columns = {
        "example": F.xxhash64("url", "is_positive"),
        "tokens": tokenize_url(F.col("url")),
    }
    with stored_steps(labelled_df.sparkSession) as materialize:
        examples_df = materialize(examples_df.withColumns(derived_columns).drop("url"))
        n_examples = examples_df.count()
        pruning = PruningSettings(
            max(min_count, min_support * n_examples, 1), min_confidence, max_tokens
        )
        frequent_df = materialize(
            _count_tokens(examples_df).where(pruning.is_frequent())
        )
        single_token_df = frequent_df.where(pruning.is_confident()).select(
            F.array("token"), *COUNT_COLUMNS
        )

        vocabulary = _vocabulary(frequent_df.where(~pruning.is_confident()))
        baskets_df = materialize(
            examples_df.select(_encode_tokens(vocabulary), "is_positive")
        )
        multi_token_df = mine_minimal_rules(baskets_df, pruning, materialize).select(
            _decode_tokens(vocabulary), *COUNT_COLUMNS
        )
        metrics = {
            "support": F.col("n_positive") / max(n_examples, 1),
            "confidence": confidence(),
        }
        return as_table(
            multi_token_df.union(single_token_df)
            .withColumns(metrics)
            .drop(*COUNT_COLUMNS)
        )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    listings: Sequence[UrlListEntry] = (),
    url_column: str = "url",
    max_rules: int = 1_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, ``listing``, ``mined_rule`` and ``verdict`` columns without a shuffle.

    The longest matching entry in ``listings`` takes precedence, with ties resolved to block. If
    none matches, a URL is blocked when a mined rule matches it. ``mined_rule`` is the best match by
    highest confidence, then highest support, then ascending ``tokens``. The rules are broadcast, so
    more than ``max_rules`` raises ``ValueError``. A null URL, or one without ``://``, has an empty
    host and path and is allowed. URLs are never truncated, and duplicate rows are preserved and get
    the same verdict.
    """
    sorted_rules_df = rules.orderBy(F.desc("confidence"), F.desc("support"), "tokens")
    ranked_rules = sorted_rules_df.limit(max_rules + 1).toArrow()["tokens"].to_pylist()
    if len(ranked_rules) > max_rules:
        raise ValueError(
            f"There are more than {max_rules} rules. Mine with a higher support."
        )
    get_index = cache_per_worker(pages.sparkSession, ranked_rules, RuleIndex)

    def find_best_rule(token_lists: pa.Array) -> pa.Array:
        return get_index().first_fitting(token_lists)

    url = F.col(url_column)
    best_rule = chunked_udf(find_best_rule, "array<string>", TOKENS_PER_CHUNK)(
        tokenize_url(url)
    )
    parsed_df = pages.withColumns(
        {"host": extract_host(url), "path": extract_path(url), "mined_rule": best_rule}
    )
    list_match = find_longest_listing_match(F.col("host"), F.col("path"), listings)
    rule_verdict = F.when(F.col("mined_rule").isNull(), "allow").otherwise("block")
    verdict = F.coalesce(list_match.verdict, rule_verdict)
    return parsed_df.withColumns({"listing": list_match.text, "verdict": verdict})


class RuleIndex:
    """An inverted index of rules, keyed by each rule's first (rarest) token."""

    def __init__(self, rules: list[list[str]]):
        self._rules = pa.array(rules, pa.list_(pa.string()))
        encoded = self._rules.flatten().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._codes = encoded.indices.to_numpy()
        self._offsets = lengths_to_offsets([len(rule) for rule in rules])
        first_codes = self._codes[self._offsets[:-1]]
        self._postings = np.argsort(first_codes, kind="stable")
        self._posting_offsets = lengths_to_offsets(
            np.bincount(first_codes, minlength=len(self._vocabulary))
        )

    def first_fitting(self, token_lists: pa.Array) -> pa.Array:
        rule_ids, offsets = self._match(token_lists)
        first_rule_ids = np.append(rule_ids, 0)[offsets[:-1]]
        return self._rules.take(pa.array(first_rule_ids, mask=np.diff(offsets) == 0))

    def _match(self, token_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of each URL's matching rules in ascending order, and per-URL offsets."""
        row_ids, codes = _encode_token_lists(token_lists, self._vocabulary)
        row_token_keys = row_ids * len(self._vocabulary) + codes
        token_indices, rule_ids = _lookup_postings(
            codes, self._postings, self._posting_offsets
        )
        row_ids = row_ids[token_indices]

        candidate_indices, required_codes = _lookup_postings(
            rule_ids, self._codes, self._offsets
        )
        is_missing = ~np.isin(
            row_ids[candidate_indices] * len(self._vocabulary) + required_codes,
            row_token_keys,
        )
        is_match = (
            np.bincount(candidate_indices[is_missing], minlength=len(rule_ids)) == 0
        )
        row_ids = row_ids[is_match]
        rule_ids = rule_ids[is_match]
        match_counts = np.bincount(row_ids, minlength=len(token_lists))
        return rule_ids[np.lexsort((rule_ids, row_ids))], lengths_to_offsets(
            match_counts
        )


def _lookup_postings(
    keys: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of index into ``keys`` and value, for all values stored under ``keys``."""
    result_offsets = lengths_to_offsets(offsets[keys + 1] - offsets[keys])
    key_indices = get_segment_ids(result_offsets)
    return (
        key_indices,
        values[offsets[keys[key_indices]] + get_segment_positions(result_offsets)],
    )


def _encode_token_lists(
    token_lists: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's row index and ``vocabulary`` index, dropping out-of-vocabulary tokens."""
    row_ids = get_segment_ids(
        lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    )
    codes = pc.index_in(token_lists.flatten(), vocabulary).fill_null(-1).to_numpy()
    return row_ids[codes >= 0], codes[codes >= 0]


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(sanitize_text(url), URL_PARTS_PATTERN, group)


def _count_tokens(examples_df: DataFrame) -> DataFrame:
    """Return per-token counts and ``holders``, an XOR digest of the examples containing the token."""
    exploded_df = examples_df.select(
        F.explode("tokens").alias("token"), "example", "is_positive"
    )
    return exploded_df.groupBy("token").agg(
        *counts(), F.bit_xor("example").alias("holders")
    )


def _vocabulary(frequent_df: DataFrame) -> pa.Array:
    """Return one representative per group of frequent tokens that always co-occur, rarest first.

    The vocabulary size is at most (mean tokens per URL) / (minimum support).
    """
    representatives_df = frequent_df.groupBy("holders", "n_baskets").agg(
        F.min("token").alias("token")
    )
    sort_keys = [("n_baskets", "ascending"), ("token", "ascending")]
    return representatives_df.toArrow().sort_by(sort_keys)["token"].combine_chunks()


def _encode_tokens(vocabulary: pa.Array) -> Column:
    """Encode ``tokens`` as ascending ``vocabulary`` indices, dropping out-of-vocabulary tokens."""

    def encode_batch(token_lists: pa.Array) -> pa.Array:
        row_ids, codes = _encode_token_lists(token_lists, vocabulary)
        offsets = lengths_to_offsets(np.bincount(row_ids, minlength=len(token_lists)))
        return segments_to_lists(codes[np.lexsort((codes, row_ids))], offsets)

    return chunked_udf(encode_batch, "array<int>")("tokens").alias("items")


def _decode_tokens(vocabulary: pa.Array) -> Column:
    """Decode ``items`` back into tokens; the inverse of :func:`_encode_tokens`."""

    def decode_batch(item_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(pc.list_value_length(item_lists).to_numpy())
        return segments_to_lists(vocabulary.take(item_lists.flatten()), offsets)

    return chunked_udf(decode_batch, "array<string>")("items").alias("tokens")
