"""Training-data preparation over large text, page and vector tables.

Each module holds one operator that takes and returns DataFrames; ``jobs``
binds them to the tables of a folder.
"""
