"""Preparation of language-model training data: search, filters, deduplication, mixing, encoding.

Every module holds one operator over plain DataFrames and a thin job
``job(spark, base)`` that applies it to the landed tables under ``base``.
"""
