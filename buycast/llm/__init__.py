"""Text corpus preprocessing for language model training.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these
conventions:

- Results are keyed by id, so rows with a null id are dropped.
- Null text is treated as an empty string. Text is never truncated.
- Rows with the same id are treated as one document for counting and ordering. Each still produces
  an output row, linked to its input text by ``text_hash`` (the ``xxhash64`` of the text).
- Other columns are never read, so their names cannot collide with internal column names.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
