"""Preparation of text corpora for language-model training.

Each module holds one operator with a general DataFrame interface, plus a thin
job of ``(spark, tables_dir)`` that applies it to a whole table.
"""
