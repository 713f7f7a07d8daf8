"""DataFrame-to-DataFrame operators. None of them collects rows or creates a session."""
