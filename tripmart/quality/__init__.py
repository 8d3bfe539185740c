"""Data quality checks for source files and warehouse tables."""
