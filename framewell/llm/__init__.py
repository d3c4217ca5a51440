"""Operators that turn a web crawl into training data for language models.

A documents table has `doc_id` and `text` columns. Both are nullable, and IDs need not be unique.
An operator returns its output columns with either `doc_id` or all input columns. In the latter
case, output columns overwrite input columns of the same name. No other column names can collide.
"""
