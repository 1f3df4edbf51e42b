"""Cluster utilities used by all layers: file system access, shared workspace and sizing."""
