"""Text corpus preprocessing for language model training: filtering, deduplication and tokenization.

The operators take a DataFrame with an integer `doc_id` and a string `text`. Other columns are
never read, and an operator that adds a column replaces any input column with the same name.
"""
