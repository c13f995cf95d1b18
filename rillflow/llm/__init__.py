"""Operators for preparing text corpora that train language models.

Each module holds one operator with its general interface and the thin job that runs it over the
``documents``, ``benchmark``, ``embeddings`` or ``conversations`` table of a folder.
"""
