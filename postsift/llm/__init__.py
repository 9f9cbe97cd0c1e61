"""Corpus preparation for language-model training: filters, deduplication, scoring, mixing and encoding.

Each operator takes a DataFrame of documents (``doc_id``, ``text`` and whatever
other columns the table has) and returns a DataFrame.
"""
