"""Reusable table operators built from DataFrame plans."""
