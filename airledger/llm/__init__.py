"""Operators that turn a corpus of documents into training data for language models.

They read the `doc_id` and `text` columns and treat null text as empty. An operator that adds
columns preserves the input columns, overwriting any with the same name as an added column.
"""
