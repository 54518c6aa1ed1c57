"""Scalar expressions and keyword rules, as Spark Column builders."""

from brandpulse.functions import rules, scalars

__all__ = ["rules", "scalars"]
