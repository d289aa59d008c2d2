"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``, and ignore any other
columns. Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD. Nothing else in the library
depends on this package.
"""
