"""Operators that prepare training data for language models.

Nothing else in the library imports this package. See its README.md for an overview.
"""
