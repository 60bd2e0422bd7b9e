"""Operators that prepare text, pages, vectors and conversations for model training."""
