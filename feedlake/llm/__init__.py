"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator on a table of documents (``doc_id``, ``text`` and
any further columns) and the named job that applies it to the whole
``documents`` table of a data folder.
"""
