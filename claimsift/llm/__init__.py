"""Corpus preparation for language model training: filtering, deduplication and packing.

Nothing else in claimsift depends on this package.
"""
