"""Operators that turn a web crawl into LLM training data. Nothing else in the library depends on them.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Each operator's docstring describes how it
handles nulls, duplicate rows and extra columns. All operators return empty output for empty input, and process texts
of any length without truncation.
"""
