"""Fingerprint documents with closed syncmers using native Spark expressions, without a shuffle.

A k-mer is a sequence of k consecutive tokens. It is a closed syncmer if its smallest s-mer by hash
is its first or last one (Edgar, 2021). Selection depends only on the k-mer itself, so texts that
share a passage select the same anchors in it regardless of context. At least one of any k - s
consecutive k-mers is selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import sanitize_text
from tillwatch.llm.expressions import indices, let

# A token is a word, or a single character in scripts written without spaces (Thai, Lao and CJK).
UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
WORD_PATTERN = rf"[^\s{UNSPACED_SCRIPT_RANGES}]+|\S"
CHARACTER_PATTERN = r"(?s)."


def with_anchors(
    docs: DataFrame,
    text_column: str = "text",
    k: int = 8,
    s: int = 2,
    tokens: str = WORD_PATTERN,
) -> DataFrame:
    """Add an ``anchors`` column with each text's fingerprint; see :func:`compute_anchors`.

    Rows are processed independently, so duplicates are preserved and equal texts get equal anchors.
    """
    return docs.withColumn("anchors", compute_anchors(F.col(text_column), k, s, tokens))


def compute_anchors(
    text: Column, k: int = 8, s: int = 2, tokens: str = WORD_PATTERN
) -> Column:
    """Return the closed syncmers of ``text`` in order, each with its token ``position`` and ``hash``.

    ``tokens`` is the regex that matches one token. A k-mer is still selected if its first or last
    s-mer ties with an interior one for the minimum. A text too short to contain a syncmer gets one
    anchor covering all its tokens; a null, empty or blank text gets none. Runtime is linear in
    text length.
    """
    if not 0 < s < k:
        raise ValueError("The inner length s must lie between 0 and k.")

    def select_anchors(token_hashes: Column) -> Column:
        def hash_ngram(position: Column, length: int) -> Column:
            return F.hash(
                *(F.get(token_hashes, position + offset) for offset in range(length))
            )

        def find_syncmer_positions(smer_hashes: Column) -> Column:
            def is_closed_syncmer(position: Column) -> Column:
                smers = [
                    F.get(smer_hashes, position + offset) for offset in range(k - s + 1)
                ]
                return F.least(smers[0], smers[-1]) == F.least(*smers)

            return F.filter(indices(F.size(token_hashes) - k + 1), is_closed_syncmer)

        def build_anchors(positions: Column) -> Column:
            anchors = F.transform(
                positions, lambda i: _make_anchor(i, hash_ngram(i, k))
            )
            is_short = (F.size(positions) == 0) & (F.size(token_hashes) > 0)
            return F.when(
                is_short, F.array(_make_anchor(F.lit(0), F.hash(token_hashes)))
            ).otherwise(anchors)

        smer_hashes = F.transform(
            indices(F.size(token_hashes) - s + 1), lambda i: hash_ngram(i, s)
        )
        return let(let(smer_hashes, find_syncmer_positions), build_anchors)

    text_tokens = F.regexp_extract_all(sanitize_text(text), F.lit(tokens), 0)
    return let(F.transform(text_tokens, lambda token: F.hash(token)), select_anchors)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as ``position:hash,...`` with hexadecimal hashes."""
    parts = F.transform(
        fingerprint, lambda a: F.concat_ws(":", a.position, F.hex(_unsigned_hash(a)))
    )
    return F.array_join(parts, ",")


def likeness(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1. Two empty fingerprints score 1.

    This is the Jaccard similarity over their anchors and pairs of adjacent anchors. A pair matches
    when both texts have the two anchors the same number of tokens apart, so moving a whole passage
    barely lowers the score, while scattering its anchors loses half of the matches.
    """

    def extract_features(fingerprint: Column) -> Column:
        def hash_adjacent_pair(anchor: Column, i: Column) -> Column:
            next_anchor = F.get(fingerprint, i + 1)
            return F.xxhash64(
                anchor.hash, next_anchor.hash, next_anchor.position - anchor.position
            )

        anchor_hashes = fingerprint.hash.cast("array<long>")
        return F.array_distinct(
            F.concat(anchor_hashes, F.transform(fingerprint, hash_adjacent_pair))
        )

    def jaccard(left_set: Column, right_set: Column) -> Column:
        def divide_by_union(intersection_size: Column) -> Column:
            union_size = F.size(left_set) + F.size(right_set) - intersection_size
            return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))

        return let(F.size(F.array_intersect(left_set, right_set)), divide_by_union)

    return let(
        let(left, extract_features),
        lambda left_set: let(
            let(right, extract_features), lambda right_set: jaccard(left_set, right_set)
        ),
    )


def matched_positions(left: Column, right: Column) -> Column:
    """Return the ``left`` and ``right`` positions of each shared anchor, in sorted order.

    Anchors from the same shared passage have the same offset between their positions. A repeated
    anchor yields one match, pairing its last occurrence on the left with its first on the right.
    """

    def tag_side(fingerprint: Column, side: int) -> Column:
        return F.transform(
            fingerprint,
            lambda a: F.struct(
                a.hash.alias("hash"),
                F.lit(side).alias("side"),
                a.position.alias("position"),
            ),
        )

    def find_adjacent_matches(merged: Column) -> Column:
        def match_next(anchor: Column, i: Column) -> Column:
            next_anchor = F.get(merged, i + 1)
            return F.when(
                (anchor.hash == next_anchor.hash) & (anchor.side != next_anchor.side),
                F.struct(
                    anchor.position.alias("left"), next_anchor.position.alias("right")
                ),
            )

        return F.sort_array(F.array_compact(F.transform(merged, match_next)))

    return let(
        F.sort_array(F.concat(tag_side(left, 0), tag_side(right, 1))),
        find_adjacent_matches,
    )


def _make_anchor(position: Column, kmer_hash: Column) -> Column:
    return F.struct(position.alias("position"), kmer_hash.alias("hash"))


def _unsigned_hash(anchor: Column) -> Column:
    return anchor.hash.cast("long").bitwiseAND(0xFFFFFFFF)
