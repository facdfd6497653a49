"""Readers for saved HTML pages, CSV text and relational tables."""
