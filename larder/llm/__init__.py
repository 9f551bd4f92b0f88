"""Preparing text for training language models: finding copies, repeats and leaks, scoring,
cleaning, packing and sharding documents.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and whatever other columns
there are) and returns a DataFrame. ``queries`` applies each to the ``documents`` table of a
folder.
"""
