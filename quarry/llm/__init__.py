"""Operators for preparing text corpora: fingerprints, duplicate search, filtering, tokenizing and packing.

Each module holds one operator with its general interface, and a function of
``(spark, root)`` that applies it to the whole ``documents`` or ``pages`` table.
"""
