"""Ingestion of delimited files into staging tables."""
