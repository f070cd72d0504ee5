"""Operators for preparing language-model training data: cleaning, screening, deduplication, mixing,
sharding, tokenizing, scoring, chat formatting, license scanning and vector search.

Each module holds one operator with a general interface over DataFrames; ``queries.py`` applies them
to the stored tables.
"""
