"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents
(``doc_id, text, lang, source``) and a ``*_job(spark, data_dir)`` that applies
it to the whole table.
"""
