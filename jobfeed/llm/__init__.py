"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents (or archived pages);
``queries`` applies them to whole tables.
"""
