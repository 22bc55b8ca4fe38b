"""Reusable plan patterns built from DataFrame operators."""
