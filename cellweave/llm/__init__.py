"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless an operator
documents otherwise:

- Null text is treated as an empty string, and texts are never truncated.
- Every input row produces one output row, including duplicates and rows with a null ``doc_id``.
- Extra columns are passed through. An output column overwrites an input column of the same name.
- An empty input produces an empty DataFrame with the usual output schema.
"""
