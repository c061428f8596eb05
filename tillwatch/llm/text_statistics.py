"""Vectorized, language-agnostic statistics for separating prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.batches import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    get_segment_ids,
    sum_segments,
)
from tillwatch.llm.words import TokenizedTexts, distinct, hash_byte_ranges

SENTENCE_TERMINATORS = b".!?"

# Each class is reported as a fraction of the text's bytes, named ``<class>_share``.
BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": b" \t",
    "stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "quote": b"\"'()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return arrays of per-text values keyed by statistic name. All are 0 for an empty text."""
    return {
        **_compute_byte_stats(texts),
        **_compute_word_stats(TokenizedTexts.of(texts)),
        **_compute_line_stats(texts),
    }


def _compute_byte_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    counts = np.bincount(
        get_segment_ids(offsets) * 256 + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    sizes = np.diff(offsets)
    frequencies = _safe_ratio(counts, sizes[:, None])
    return {
        "n_bytes": sizes,
        "byte_entropy": -(frequencies * np.log2(np.where(counts, frequencies, 1))).sum(
            axis=1
        ),
        **{
            f"{class_name}_share": _safe_ratio(
                counts[:, list(byte_values)].sum(axis=1), sizes
            )
            for class_name, byte_values in BYTE_CLASSES.items()
        },
    }


def _compute_word_stats(words: TokenizedTexts) -> dict[str, np.ndarray]:
    counts = np.diff(words.offsets)
    lengths = words.ends - words.starts
    return {
        "n_words": counts,
        "mean_word_bytes": _safe_ratio(sum_segments(lengths, words.offsets), counts),
        "short_word_share": _safe_ratio(
            sum_segments(lengths <= 3, words.offsets), counts
        ),
        "long_word_share": _safe_ratio(
            sum_segments(lengths >= 20, words.offsets), counts
        ),
        "distinct_word_share": _safe_ratio(np.diff(words.shingle_sets(1)[1]), counts),
        "distinct_trigram_share": _safe_ratio(
            np.diff(words.shingle_sets(3)[1]), counts - 2
        ),
    }


def _compute_line_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    has_text = pc.binary_length(lines).to_numpy() > 0
    offsets = lengths_to_offsets(sum_segments(has_text, line_lists.offsets.to_numpy()))
    data, line_offsets = get_bytes_and_offsets(lines.filter(has_text))

    counts = np.diff(offsets)
    lengths = np.diff(line_offsets)
    n_distinct = np.diff(distinct(hash_byte_ranges(data, line_offsets), offsets)[1])
    has_terminator = np.isin(data[line_offsets[1:] - 1], list(SENTENCE_TERMINATORS))
    return {
        "n_lines": counts,
        "mean_line_bytes": _safe_ratio(sum_segments(lengths, offsets), counts),
        "short_line_share": _safe_ratio(sum_segments(lengths < 30, offsets), counts),
        "ended_line_share": _safe_ratio(sum_segments(has_terminator, offsets), counts),
        "repeated_line_share": _safe_ratio(counts - n_distinct, counts),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
