"""Preparation of language-model training text: filters, deduplication, tokens, packing, sharding.

Every operator takes a DataFrame and returns one, and each module also holds a
``*_report`` function of (spark, folder) that applies the operator to a whole
landed table.  Nothing else in the library imports this package.
"""
