"""Corpus preparation for language-model training: one module per operator.

Every operator takes DataFrames and returns a DataFrame.  Text columns may hold nulls, empty
strings and very long texts; each module's docstring states the result for them.
"""
