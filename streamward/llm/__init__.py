"""Operators for preparing text corpora that train language models.

Each module holds one operator that takes and returns DataFrames: duplicate
removal (lines, exact texts, near copies, long shared substrings), filters
(listed urls, toxic text, licence notices, leaked benchmark items) and
tokenizers. ``queries`` applies them to stored tables with production settings.
"""
