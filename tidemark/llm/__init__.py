"""Preparation of text corpora: de-duplication, search, tokens, archives.

Each module holds one operator with a general interface on DataFrames;
``jobs`` applies them to the tables of a folder.
"""
