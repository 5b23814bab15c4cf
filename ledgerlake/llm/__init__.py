"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages, vectors or
conversations; :mod:`ledgerlake.llm.queries` applies them to whole tables.
"""
