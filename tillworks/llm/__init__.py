"""Text corpus preprocessing for language model training: filtering, scoring, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. ``queries`` applies each operator to a directory of tables.
"""
