"""Scalar Column expressions with the clinic database's semantics, and the clinic's own functions."""
