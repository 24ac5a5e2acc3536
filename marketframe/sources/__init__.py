"""Reading the input tables, writing and reading stages, and the tracking table."""
