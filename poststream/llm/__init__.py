"""Jobs that turn a crawl into language-model training data.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
stored tables.  Nothing outside this package imports it.
"""
