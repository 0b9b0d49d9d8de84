"""Text-corpus operators for preparing language-model training data.

Every operator is a function of DataFrames that returns DataFrames; ``jobs`` applies
each of them to one corpus folder with its usual parameters.
"""
