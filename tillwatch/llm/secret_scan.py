"""Detect and redact credentials in text using native Spark expressions, without a shuffle.

Regex patterns detect secrets with a known format. Other secrets are detected by entropy: every
long run of one character class is a candidate, and it is reported if any of its windows has high
Shannon entropy and it matches no allow-list entry.
"""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import sanitize_text
from tillwatch.llm.expressions import indices, let, prefix_scan


@dataclass(frozen=True)
class SecretPattern:
    """A Java regex whose ``group`` captures a secret. The group must end where the match ends."""

    kind: str
    regex: str
    min_length: int = 1
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule for runs of ``alphabet`` characters.

    A run is a secret if any ``window`` consecutive characters have at least ``min_bits`` of entropy.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_bits=4.0,
    ),
)

# High-entropy false positives: words, numbers and paths (no digit adjacent to a letter), UUIDs,
# placeholders, sequential characters, and Subresource Integrity hashes.
ALLOW_LIST = (
    r"^(?!.*(?:[A-Za-z][0-9]|[0-9][A-Za-z]))",
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|placeholder|changeme|dummy|xxxxxx",
    r"(?i)abcdefgh|0123456789",
    r"^sha(?:256|384|512)-",
)

# Sums of c * log2(c) use fixed point so the sliding window does not accumulate rounding error.
FIXED_POINT_SCALE = 2**40


def with_secrets(
    docs: DataFrame,
    text_column: str = "text",
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``, an array of ``kind``, ``start`` and ``end`` (code points, end exclusive).

    Spans are sorted by start, then by the order of ``patterns`` and ``classes``. Spans of the same
    kind never overlap. ``allow_list`` holds regexes that suppress entropy candidates; pattern
    matches are never suppressed. Null and empty texts have no spans. Rows are scanned independently,
    so duplicates are preserved and get the same spans. Runtime is near-linear in text length.

    By default a pattern's span covers only the secret, as needed for redaction. With
    ``whole_matches`` it covers the full match, such as an assignment including the variable name.
    """

    def find_spans(text: Column) -> Column:
        detections = [
            _find_pattern_matches(text, pattern, whole_matches) for pattern in patterns
        ]
        detections += [
            _find_high_entropy_runs(text, char_class, allow_list)
            for char_class in classes
        ]
        kinds = F.lit([detector.kind for detector in (*patterns, *classes)])
        ranked_spans = [
            _to_ranked_spans(matches, rank) for rank, matches in enumerate(detections)
        ]
        return F.transform(
            F.sort_array(F.concat(*ranked_spans)),
            lambda span: F.struct(
                F.get(kinds, span.rank).alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )

    return docs.withColumn("secrets", let(sanitize_text(text_column), find_spans))


def redact(
    docs: DataFrame, text_column: str = "text", mark: str = "[REDACTED]"
) -> DataFrame:
    """Replace the ``secrets`` found by :func:`with_secrets` with ``mark``.

    Overlapping or adjacent spans are merged into one replacement. Texts without secrets,
    including nulls, are unchanged.
    """
    text, spans = F.col(text_column), F.col("secrets")

    def replace_spans(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def redact_span(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            is_disjoint = (i == 0) | (span.start > prev_end)
            return F.when(
                is_disjoint, F.concat(slice_text(prev_end, span.start), F.lit(mark))
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    redacted = let(
        F.split(sanitize_text(text), ""),
        lambda chars: let(
            prefix_scan(spans.end, F.greatest),
            lambda max_ends: replace_spans(chars, max_ends),
        ),
    )
    return docs.withColumn(
        text_column, F.when(F.size(spans) > 0, redacted).otherwise(text)
    )


def peak_entropy(
    candidate: Column, char_class: CharacterClass, enough: float = math.inf
) -> Column:
    """Return the maximum window entropy of ``candidate`` in bits per character.

    The result is null if ``candidate`` is shorter than one window.

    A window's entropy is log2(w) - mass / w, where mass is the sum of c * log2(c) over its
    character counts. Each step updates only the counts of the incoming and outgoing characters.
    The scan short-circuits once entropy reaches ``enough``, which keeps encoded files cheap.
    """
    window = char_class.window
    counters = _PackedCounters(char_class)
    masses = [
        round(count * math.log2(max(count, 1)) * FIXED_POINT_SCALE)
        for count in range(window + 2)
    ]
    mass_deltas = F.array(
        *(F.lit(b - a).cast("long") for a, b in zip(masses, masses[1:]))
    )
    mass_threshold = (math.log2(window) - enough) * window * FIXED_POINT_SCALE

    def make_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return F.struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    def find_min_mass(bit_offsets: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            incoming = F.get(bit_offsets, i)
            outgoing = F.coalesce(F.get(bit_offsets, i - window), F.lit(-1))
            prior_count = counters.get(acc.counts, incoming) - (
                incoming == outgoing
            ).cast("int")
            removed_mass = F.coalesce(
                F.get(mass_deltas, counters.get(acc.counts, outgoing) - 1), F.lit(0)
            )
            mass = acc.mass - removed_mass + F.get(mass_deltas, prior_count)
            min_mass = F.when(i >= window - 1, F.least(acc.least, mass))
            next_state = make_state(
                counters.moved(acc.counts, outgoing, incoming), mass, min_mass
            )
            return F.when(acc.least <= mass_threshold, acc).otherwise(next_state)

        initial_state = make_state(
            counters.zeros(), F.lit(0).cast("long"), F.lit(None).cast("long")
        )
        return F.aggregate(
            indices(F.size(bit_offsets)), initial_state, slide_window
        ).least

    bit_offsets = F.transform(
        F.split(candidate, ""), lambda char: counters.place_of(char)
    )
    return math.log2(window) - let(bit_offsets, find_min_mass) / (
        window * FIXED_POINT_SCALE
    )


class _PackedCounters:
    """Per-character counters, bit-packed into 64-bit words because each step copies the whole array.

    A counter is addressed by its bit offset. Spark takes shift amounts modulo 64.
    """

    def __init__(self, char_class: CharacterClass):
        self._alphabet = char_class.alphabet
        self._bits = 1 << char_class.window.bit_length().bit_length()

    def place_of(self, char: Column) -> Column:
        return (F.instr(F.lit(self._alphabet), char) - 1) * self._bits

    def zeros(self) -> Column:
        n_words = math.ceil(len(self._alphabet) * self._bits / 64)
        return F.array_repeat(F.lit(0).cast("long"), n_words)

    def get(self, words: Column, bit_offset: Column) -> Column:
        shifted = F.call_function(
            "shiftright", F.get(words, F.shiftright(bit_offset, 6)), bit_offset
        )
        return shifted.bitwiseAND(2**self._bits - 1).cast("int")

    def moved(self, words: Column, source: Column, target: Column) -> Column:
        """Return ``words`` with the ``source`` counter decremented and ``target`` incremented."""

        def unit_delta(bit_offset: Column, word_index: Column) -> Column:
            shifted = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
            return F.when(F.shiftright(bit_offset, 6) == word_index, shifted).otherwise(
                0
            )

        return F.transform(
            words, lambda word, i: word - unit_delta(source, i) + unit_delta(target, i)
        )


def _find_pattern_matches(
    text: Column, pattern: SecretPattern, whole_matches: bool
) -> Column:
    def extract_secret(match: Column) -> Column:
        value = F.regexp_extract(match.value, pattern.regex, pattern.group)
        return _match(value, match.end) if pattern.group else match

    def meets_min_length(match: Column) -> Column:
        return F.length(extract_secret(match).value) >= pattern.min_length

    matches = F.filter(_find_regex_matches(text, pattern.regex), meets_min_length)
    return matches if whole_matches else F.transform(matches, extract_secret)


def _find_high_entropy_runs(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_regex = "|".join(f"(?:{entry})" for entry in allow_list) or "(?!)"

    def is_secret(run: Column) -> Column:
        entropy = peak_entropy(run.value, char_class, enough=char_class.min_bits)
        return ~run.value.rlike(allow_regex) & (entropy >= char_class.min_bits - 1e-9)

    candidate_regex = f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    return F.filter(_find_regex_matches(text, candidate_regex), is_secret)


def _find_regex_matches(text: Column, regex: str) -> Column:
    """Return the leftmost non-overlapping matches, deriving end offsets from the gaps between them."""

    def with_end_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, regex), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = let(strides, lambda lengths: prefix_scan(lengths, operator.add))
        return F.when(F.size(values) > 0, F.zip_with(values, ends, _match)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, F.lit(regex), 0), with_end_offsets)


def _match(value: Column, end: Column) -> Column:
    return F.struct(value.alias("value"), end.alias("end"))


def _to_ranked_spans(matches: Column, rank: int) -> Column:
    return F.transform(
        matches,
        lambda match: F.struct(
            (match.end - F.length(match.value)).alias("start"),
            F.lit(rank).alias("rank"),
            match.end.alias("end"),
        ),
    )
