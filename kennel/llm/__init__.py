"""Operators for preparing large text corpora for language-model training.

Each module holds one operator that works on a DataFrame of documents (or
pages) and a function of (spark, data_folder) that applies it to a stored
table. ``corpus`` holds what they share.
"""
