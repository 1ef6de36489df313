"""Preparing text corpora for language-model training: sharding, mixing, filtering, deduplication, tokenizing.

Every module holds one operator on DataFrames; ``jobs`` applies them to a
folder of tables. The rest of the library does not use this subpackage.
"""
