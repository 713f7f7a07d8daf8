"""Column builders: every function takes and returns a ``Column`` of built-in expressions."""
