"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless an
operator documents otherwise:

- It returns one row per input row, with all input columns plus its output columns. An output column
  overwrites an input column of the same name; no other name collisions can occur.
- Null text is treated as an empty string, and empty input gives an empty result with the same schema.
- Rows with the same ``doc_id`` and ``text`` are one document: corpus statistics count it once and
  every duplicate row gets its result. Rows with a shared or null id are distinguished by their text.

Nothing else in the library imports this package.
"""
