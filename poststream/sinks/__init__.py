"""Writers for the message log, the search index and versioned tables."""
