"""Prepare text corpora for language-model training: extract, filter, deduplicate, encode, pack.

This package is separate from the telemetry jobs, which never import it. All operators follow these
conventions, in addition to those in their own docstrings:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty DataFrame with the usual output schema.
- Operators that add columns preserve all rows, including duplicates, and all other columns. An
  output column replaces an input column of the same name.
- Operators that return a new table read only the specified columns.
"""
