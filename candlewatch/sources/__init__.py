"""Table locations, schemas, and safe read and write operations."""
