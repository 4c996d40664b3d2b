"""Text corpus preparation for language-model training: filter, deduplicate, tokenize and pack.

The operators take and return DataFrames; :mod:`voltfare.llm.jobs` applies them to a data folder.
Nothing else in voltfare depends on this package.
"""
