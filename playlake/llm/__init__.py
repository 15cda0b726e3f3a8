"""Text corpus preparation for language model training: filtering, deduplication, scoring, tokenization and sharding.

Every operator takes documents as a DataFrame with an integer ``doc_id`` and a string ``text``. Null text is treated
as an empty string. Output columns overwrite input columns of the same name, and an empty input produces an empty
result.
"""
