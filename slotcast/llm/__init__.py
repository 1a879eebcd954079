"""Text corpus preparation for language-model training: filtering, deduplication, scoring and tokenization.

Operators take and return DataFrames; `queries` applies them to the tables in an input directory.
Nothing else in the library depends on this package.
"""
