"""Storage and catalog access: source tables, the lake and its external table."""
