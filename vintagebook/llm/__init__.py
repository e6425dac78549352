"""Preparing text corpora for language-model training.

Operators take a DataFrame of documents (an id and a text column, by default
``doc_id`` and ``text``) and work on all rows and whole texts. Nothing else in
the library imports this package.
"""
