"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames with its own general interface,
and a thin job taking (spark, folder of input tables) that runs it over a whole
table. ``tables.py`` has what they share.
"""
