"""Tables maintained incrementally from batches of order changes."""
