"""Schema definitions, file readers and writers, and versioned output tables."""
