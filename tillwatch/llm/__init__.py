"""Operators that prepare a text corpus for training language models.

All operators take and return DataFrames. In addition to their own documented behaviour, they
follow these conventions:

- Ids are integers. Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Columns that an operator does not read never affect it. An output column overwrites any input
  column with the same name.
- Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""
