"""Prepare text corpora for language-model training: filtering, deduplication, mixing and packing.

Each module implements one operator or helper, and ``queries`` applies the operators to a directory of
tables. Nothing else in the library depends on this package.
"""
