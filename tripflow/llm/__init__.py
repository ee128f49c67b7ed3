"""Text corpus preprocessing for language model training: filtering, deduplication, scoring and packing.

Every operator takes a stored table with an integer ``doc_id`` and a ``text`` column, and handles edge cases the same way:

- Null text is treated as an empty string. Texts are always processed in full.
- Rows with a null ``doc_id`` are dropped because they cannot be identified in the output.
- Rows are deduplicated by ``doc_id``, keeping the one with the maximum ``text`` value.
- Other columns are ignored regardless of name. Functions that return documents pass them through unchanged.
- An empty table produces an empty result with the usual schema.

Task code is serialized with each task, so executors need the third-party libraries but not this package.
"""
