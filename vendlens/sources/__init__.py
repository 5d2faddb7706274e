"""Typed table loading, ingestion jobs and basket text files."""
