"""Preparation of text corpora for language-model training.

Nothing else in the library imports this subpackage.  Every operator takes a
DataFrame and the names of its key and text columns and returns a new one that
holds the key and the results, so extra columns of the input never clash.
"""
