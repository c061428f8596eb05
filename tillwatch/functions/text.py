"""Clean manually maintained names and parse extract lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.money import AMOUNT_TYPE

# Extract line format: timestamp, optional amount, client. Fields are not quoted or padded.
EXTRACT_LINE_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,(-?\d{1,16}(\.\d{1,2})?)?,[^,]+\z"
)


def remove_whitespace(text: Column | str) -> Column:
    """Remove all Unicode whitespace from ``text``, including no-break and thin spaces."""
    return F.regexp_replace(text, r"(?U)\s+", "")


def remove_suffix(text: str, suffix: str) -> Column:
    """Remove ``suffix`` from ``text``, which is assumed to end with it."""
    return F.left(text, F.length(text) - len(suffix))


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes. Unlike in a URL query string, plus signs are preserved."""
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)


def parse_extract_line(line: str = "line") -> Column:
    """Parse a line into a struct of ``txn_date``, ``tpv`` and ``client``, or null if malformed.

    ``txn_date`` is null if it is well-formed but invalid, such as 30 February.
    """
    timestamp = F.substring_index(line, ",", 1)
    client = F.substring_index(line, ",", -1)
    amount = F.substring_index(F.substring_index(line, ",", 2), ",", -1)
    fields = F.struct(
        timestamp.try_cast("timestamp_ntz").alias("txn_date"),
        amount.try_cast(AMOUNT_TYPE).alias("tpv"),
        client.alias("client"),
    )
    return F.when(F.col(line).rlike(EXTRACT_LINE_PATTERN), fields)
