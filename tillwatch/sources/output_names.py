"""Encode and decode CSV output names in partition directories, ``file_name=<name>``.

Most names are left unchanged. However, a JVM started without a UTF-8 locale, as under cron, cannot
use non-ASCII names on a local file system. These are encoded as a tilde followed by the URL-encoded
name, with percent signs replaced by tildes so that Spark does not escape them again.
"""

from __future__ import annotations

from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTPUT_PREFIX = "file_name="


def encode_partition_value(name: Column, ascii_only: bool) -> Column:
    """Encode an output name as a partition value."""
    encoded = F.concat(F.lit("~"), F.translate(F.url_encode(name), "%", "~"))
    has_non_ascii = F.octet_length(name) > F.length(name)
    return F.when(
        name.startswith("~") | (F.lit(ascii_only) & has_non_ascii), encoded
    ).otherwise(name)


def decode_partition_value(value: Column) -> Column:
    """Decode a value produced by :func:`encode_partition_value`."""
    decoded = F.url_decode(F.translate(F.substr(value, F.lit(2)), "~", "%"))
    return F.when(value.startswith("~"), decoded).otherwise(value)


def decode_folder_name(folder_name: str) -> str:
    value = unquote(folder_name.removeprefix(OUTPUT_PREFIX))
    return unquote_plus(value[1:].replace("~", "%")) if value.startswith("~") else value
