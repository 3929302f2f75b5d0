"""Text corpus preparation for language model training: filtering, deduplication, redaction, mixing and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns; some also require ``lang`` or ``source``. They select
only the columns they need, so extra columns cannot cause name collisions. Null text is treated as an empty string, and
words are split on ASCII whitespace. No other part of the library imports this package.
"""
