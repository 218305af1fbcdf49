"""Preparing text corpora for language-model training.

Each module holds one operator. Operators take DataFrames and return
DataFrames; ``queries`` applies them to the stored tables with production
parameters.
"""
