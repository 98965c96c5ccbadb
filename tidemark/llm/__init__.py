"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``, ``source``, ...) and the
job that applies it to a whole folder of tables. Operators read only the columns they name, so further
columns of the input never clash with theirs.
"""
