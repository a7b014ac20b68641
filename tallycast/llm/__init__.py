"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and encoding.

Operators take a DataFrame of documents with `doc_id` and `text`, or of pages with `page_id`, `url` and
`html`. Unless documented otherwise, edge cases are handled as follows:

- Null text is treated as empty, and text is never truncated. Task memory scales with the longest
  text, not with partition size.
- A null id is treated like any other id. Duplicate rows each produce their own output row.
- Empty input produces an empty result with the usual schema.
- An input column with the same name as an output column is overwritten. Other columns are not read or modified.
"""
