"""Composed analyses and load jobs built from the operators."""
