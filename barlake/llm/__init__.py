"""Text preparation for language-model training: extraction, filtering, deduplication, search, mixing and sharding.

Nothing else in the library imports this package, so it can be excluded from an installation.

Unless an operator documents otherwise, IDs are integers, null text is treated as an empty string, invalid UTF-8 bytes
are decoded as U+FFFD, and additional input columns have no effect, regardless of their names.
"""
