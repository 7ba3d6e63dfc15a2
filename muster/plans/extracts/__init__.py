"""Dashboard extracts: summaries of the mart that are stored as tables and published as JSON documents."""
