"""Operators that turn crawled documents into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` columns, and a *word* is a
sequence of characters other than ASCII whitespace. *Earlier* refers to ascending ``doc_id`` order, with nulls last.
Extra columns never affect an operator. If they are passed through, output columns overwrite those with the same name.
"""
