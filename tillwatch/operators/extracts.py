"""Parse raw extract lines, quarantine the malformed ones and build the load log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import money_sum
from tillwatch.functions.text import parse_extract_line, remove_suffix
from tillwatch.operators.joins import Measures, aggregate_measures
from tillwatch.operators.partitioning import repartition_by_shard, compute_shard_counts

# An extract's file name is the group's name followed by this suffix.
EXTRACT_SUFFIX = "_data.csv"
EXTRACT_COLUMNS = ["txn_date", "tpv", "client"]

ROWS_PER_PART = 100_000

LOG_MEASURES: Measures = {
    "n_good": F.sum,
    "n_bad": F.sum,
    "tpv": money_sum,
    "first_date": F.min,
    "last_date": F.max,
}


def extract_file_name() -> Column:
    return F.concat("series_id", F.lit(EXTRACT_SUFFIX)).alias("file_name")


def series_id_from_file_name() -> Column:
    return remove_suffix("file_name", EXTRACT_SUFFIX).alias("series_id")


def repartition_for_write(df: DataFrame) -> DataFrame:
    """Repartition for writing: one shard per ``file_name``, or several for a large file."""
    shard_counts = compute_shard_counts(df, "file_name", ROWS_PER_PART)
    return repartition_by_shard(df, "file_name", shard_counts).drop("_shard")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into its three fields, or keep its raw text in ``bad_line`` if malformed."""
    # Use a generator to parse once; with a projection, Spark would re-parse for every filter.
    parsed = lines.select("file_name", "line", F.inline(F.array(parse_extract_line())))
    is_valid = F.col("txn_date").isNotNull()
    return parsed.select(
        "file_name",
        *[F.when(is_valid, F.col(name)).alias(name) for name in EXTRACT_COLUMNS],
        F.when(~is_valid, F.col("line")).alias("bad_line"),
    )


def filter_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.where(F.col("bad_line").isNull()).drop("bad_line")


def get_group_payments(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid lines of group extracts, with ``series_id`` derived from the file name."""
    return filter_valid_lines(parsed_lines).select(
        series_id_from_file_name(), *EXTRACT_COLUMNS
    )


def filter_malformed_lines(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.where(F.col("bad_line").isNotNull()).select(
        "file_name", "bad_line"
    )


def build_load_log(parsed_lines: DataFrame) -> DataFrame:
    """Return each file's valid and malformed line counts, and its valid volume and date range."""
    entries = parsed_lines.withColumns(
        {
            "n_good": F.col("txn_date").isNotNull().cast("long"),
            "n_bad": F.col("bad_line").isNotNull().cast("long"),
            "first_date": F.col("txn_date"),
            "last_date": F.col("txn_date"),
        }
    )
    return aggregate_measures(entries, ["file_name"], LOG_MEASURES)
