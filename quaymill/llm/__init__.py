"""Training-data preparation for language models: filtering, deduplication, scanning, tokenization and search.

Document operators require the columns ``doc_id`` and ``text``. Unless documented otherwise, they return one row per
input row (including duplicates and null ids), treat null text as empty and return an empty result for empty input.
Other input columns never affect the result, regardless of their names; filters pass them through unchanged.
"""
