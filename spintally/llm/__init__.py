"""Text preprocessing for LLM training: filtering, deduplication, data mixing, formatting and token counting.

Documents are rows with an integer `doc_id` and a `text` column. Nothing else in the library imports this package.
"""
