"""Read-only analytics reports on the flat HR tables and the data mart."""
