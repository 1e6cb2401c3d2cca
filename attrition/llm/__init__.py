"""Preparation of text corpora for language-model training, one operator per module.

Every operator takes DataFrames and returns DataFrames; the function at the end of
each module applies it to a stored table.  Nothing outside this package imports it.
"""
