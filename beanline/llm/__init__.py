"""Operators for preparing language-model training data.

Each module holds one operator on Spark DataFrames: tokenising, packing,
deduplication, quality and toxicity filters, URL rules, language-model scores and
archive and token files. ``queries`` applies them to whole tables.
"""
