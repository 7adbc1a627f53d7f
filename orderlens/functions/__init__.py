"""Column expressions shared by the operators; all run inside Spark's code generation."""

from orderlens.functions.search import like_contains

__all__ = ["like_contains"
           ]
