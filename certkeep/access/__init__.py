"""Access control policies evaluated as DataFrames.

These transformations evaluate and audit access policies. They are not a security boundary: anyone
with read access to the underlying files can bypass them.
"""
