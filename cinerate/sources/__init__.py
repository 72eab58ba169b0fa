"""Readers and parsers for the rating archive, the catalogue and landed feed files."""
