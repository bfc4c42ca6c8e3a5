"""Operators that prepare text, page and vector collections as training data."""
