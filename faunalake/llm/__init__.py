"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing.

Operators take a DataFrame with `doc_id` (bigint) and `text` columns. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Every row is a document. Ids may be null or non-unique, and repeated rows count as duplicates.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored or passed through. Any that share an output column's name are replaced.

Nothing else in the library imports this package.
"""
