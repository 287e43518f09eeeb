"""Operators for preparing text corpora for language-model training.

Each module holds one operator (DataFrame in, DataFrame out); ``jobs`` applies
them to the tables of a table root.  Documents have the columns ``doc_id``,
``text``, ``lang``, ``source`` and ``n_chars``; operators read ``doc_id`` and
``text`` only and pass other columns through where they return documents.

A row is identified by its id together with a hash of its text, so repeated
ids and null ids are handled: null ids are one id of their own that sorts
first, and rows that repeat both id and text count as one document.
"""
