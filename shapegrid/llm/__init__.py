"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns. The rest of the library does not
depend on this subpackage.
"""
