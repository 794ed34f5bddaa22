"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of tables. Nothing else in the package depends on this subpackage.
"""
