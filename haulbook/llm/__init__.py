"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

The rest of the library doesn't import this package. Unlike the other operators, these run Python on the executors.
"""
