"""Jobs that prepare text for training language models.

Each module holds one job as functions from DataFrames to DataFrames; ``queries`` applies
them to a folder of tables. Nothing else in the library depends on this package.
"""
