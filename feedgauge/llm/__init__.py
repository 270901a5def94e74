"""Corpus preparation for language model training: filtering, deduplication, packing and output.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as empty, and each text is processed whole, so the longest one must fit in task memory;
- `doc_id` may be null or duplicated, and every row is treated as a separate document;
- empty input produces an empty result with the usual schema;
- extra columns never affect the result, and are overwritten if their names collide with output columns.
"""
