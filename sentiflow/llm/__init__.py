"""Preparing large text corpora for language-model training.

Every module holds one operator over a table of documents (``doc_id``,
``text``, ``source``, ``lang``) or of conversations, and a job of
``(spark, tables_dir)`` that applies it to a whole stored table.
"""
