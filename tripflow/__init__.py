"""Spark jobs that turn monthly taxi trip files into curated tables, and analyse them."""

__version__ = "0.1.0"
