"""Operators for preparing text corpora: deduplication, cleaning, scoring and tokenizing."""
