"""Operators that turn a text corpus into training data for language models.

The input is a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``. Unless documented
otherwise, each row is a separate document, even if it is a duplicate or has a null id; null text is treated as
empty; text is never truncated; extra columns are ignored, regardless of their names; and empty input produces
empty output.
"""
