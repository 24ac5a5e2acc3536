"""DataFrame-to-DataFrame operators.  Keys, order and columns are parameters."""
