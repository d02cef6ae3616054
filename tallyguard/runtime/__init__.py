"""Spark runtime utilities: session tuning, file system access and shared scratch space."""
