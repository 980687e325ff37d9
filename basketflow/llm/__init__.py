"""Operators for preparing text corpora: scoring, labelling, deduplication, search and encoding.

Each module holds one operator on plain DataFrames; ``queries`` applies them to a folder of tables.
"""
