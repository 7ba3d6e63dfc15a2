"""Data-quality jobs for the raw feeds, the mart and the flat HR tables."""
