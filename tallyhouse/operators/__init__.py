"""Relational operators that tolerate heavily skewed keys."""
