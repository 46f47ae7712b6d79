"""DataFrame-to-DataFrame operators.  None of them names a test table or a path."""
