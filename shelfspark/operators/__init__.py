"""DataFrame operators over the catalog, its change feed and hover requests."""
