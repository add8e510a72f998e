"""Training-data operators for text corpora: quality, de-duplication, tokens, archives, search.

Nothing else in the library imports this package.
"""
