"""Operators that turn a text corpus into training data: cleaning, scanning, deduplicating and tokenising.

Each document is a row with ``doc_id`` and ``text`` columns. Unless documented otherwise, operators follow these rules:

* Each input row produces one output row, so an empty input gives an empty output and duplicates are preserved.
* Null text is treated as an empty string. Null and duplicate ``doc_id`` values pass through unchanged.
* Texts are never truncated, regardless of length.
* An output column overwrites an input column of the same name. Other extra columns never affect the result.
"""
