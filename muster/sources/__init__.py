"""Readers and writers for input tables, delimited files, warehouse tables and JSON documents."""
