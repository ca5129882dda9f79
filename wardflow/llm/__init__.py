"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface and one query that
applies it to a folder of tables.
"""
