"""Readers for landed files and the raw input tables."""
