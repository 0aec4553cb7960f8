"""Jobs that prepare documents, pages and vectors for training language models.

Every operator takes and returns DataFrames; ``queries`` applies them to named
tables in a folder. Nothing else in the library imports this package.
"""
