"""Text corpus preparation for language model training: filtering, deduplication, formatting and packing.

Each operator has its own module, and ``jobs`` applies them to a directory of Parquet tables. The rest of the
library does not depend on this package.
"""
