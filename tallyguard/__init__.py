"""Tallyguard: Spark pipelines that turn raw bank feeds into clean tables, fraud signals and scores."""

__version__ = "0.1.0"
