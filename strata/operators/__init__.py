"""Reusable DataFrame operators: table mutations, checks, deduplication,
validity history, ranking, sketches and itemset mining.

Operators take column names and mappings as arguments and know nothing about
particular tables.
"""
