"""Text corpus preprocessing for language model training.

Operators that add columns preserve all input rows and all other columns, and overwrite any existing column with
the same name as an added one. Nothing else in the library depends on this package.
"""
