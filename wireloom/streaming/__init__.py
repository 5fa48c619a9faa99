"""Long-running streaming jobs and utilities to start, stop and restart them."""
