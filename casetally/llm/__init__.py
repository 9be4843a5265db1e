"""Text corpus preprocessing for language model training.

The operators work on documents: rows with a string ``text`` and an integer ``doc_id``. Unless its
docstring says otherwise, every operator follows these rules.

- Null text is treated as an empty string, and text is never truncated.
- Every input row produces one output row, including duplicates and rows with a null ``doc_id``.
- Other columns pass through. An input column with the same name as an output is overwritten.
- An empty DataFrame produces an empty DataFrame with the output schema.

Nothing outside this package imports it, so it can be left out of a deployment.
"""
