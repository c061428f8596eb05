"""Pure DataFrame-to-DataFrame transformations that perform no I/O.

Payments are unbounded and skewed, so they are only filtered, joined to lookups and pre-aggregated.
A series has one row per two-hour bucket, at most 4,392 a year regardless of volume. Per-series
windows and grouping are therefore safe after bucket aggregation or deduplication, but never before.
"""
