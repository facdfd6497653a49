"""Preparation of text corpora for language-model training: filtering, deduplication, tokens and web archives.

Operators take and return DataFrames.  ``reports`` holds one ``(spark, folder)``
job per operator over a whole table folder.
"""
