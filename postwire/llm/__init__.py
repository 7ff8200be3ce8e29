"""Preparing text corpora for language-model training: filters, duplicates, leaks, privacy, packing, shards.

Nothing else in the library imports this package. Operators take DataFrames and
keep their own interfaces; :mod:`postwire.llm.queries` applies each of them to
the ``documents`` table of a folder.
"""
