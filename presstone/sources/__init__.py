"""I/O for input tables, warehouse tables, feed archives and scratch storage."""
