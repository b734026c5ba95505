"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``),
pages or embeddings.  ``jobs`` applies the operators to the tables of a folder.
Nothing else in the library imports this subpackage.
"""
