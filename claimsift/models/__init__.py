"""Classifier implementations for scoring a text column."""
