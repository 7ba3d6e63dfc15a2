"""Jobs that migrate feeds to their new schemas."""
