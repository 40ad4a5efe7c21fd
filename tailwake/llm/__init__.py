"""Text preparation for language-model training: scoring, filtering, deduplication and mixing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``, and some also read ``lang`` or
``source``. They share these conventions:

- All columns are nullable, and ids need not be unique. Null text is treated as empty.
- Texts are processed in full, regardless of length.
- Extra columns, under any name, are ignored by reporting operators and preserved by filters.
- Empty input produces an empty result.
"""
