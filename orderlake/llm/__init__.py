"""Operators that turn raw documents into training data for language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. These conventions apply to every
operator; see each operator's docstring for its specific behaviour.

- Null text is treated as an empty string. Texts are never truncated.
- A null ``doc_id`` is a valid id and sorts first.
- Duplicate rows are preserved and get identical results.
- Empty input produces an empty result with the same output schema.
- Functions named ``with_...`` add columns, overwriting input columns with the same names. Other
  input columns never affect the result, regardless of their names.
"""
