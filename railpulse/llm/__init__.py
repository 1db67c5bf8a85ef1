"""Preparation of text corpora for language-model training.

One module per operator.  Every operator takes DataFrames and returns
DataFrames; ``queries`` applies them to a folder of tables.
"""
