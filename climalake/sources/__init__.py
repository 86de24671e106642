"""I/O for the weather API, lake datasets and warehouse tables."""
