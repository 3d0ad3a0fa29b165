"""Column expressions shared by the operators: payload checks, geometry tests and time windows."""
