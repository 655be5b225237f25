"""Operators that turn a raw corpus into training data for language models.

They accept any DataFrame with an integer ``doc_id`` and a ``text`` column (for vectors: ``vec_id``,
``embedding`` and ``label``). Each operator reads only its documented columns, so extra columns have
no effect, regardless of name. Texts are never truncated, and empty input produces empty output.
Each operator documents how it handles nulls, empty texts, ties and duplicate rows.

The rest of the library does not depend on this subpackage.
"""
