"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents (``doc_id``, ``text``) or vectors. ``jobs`` applies
each operator to the stored tables. Nothing else in the library depends on this package.
"""
