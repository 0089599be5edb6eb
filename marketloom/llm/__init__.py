"""Text corpus preparation for language model training: reading, filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. Its operators take and return DataFrames, and ``jobs`` applies
each operator to a data directory.

Operators scan their input more than once, so it should be a file-backed table. They read only the columns they
reference. Operators that return documents pass all other columns through unchanged, regardless of column name.
"""
