"""Build, maintain and search the persisted index."""
