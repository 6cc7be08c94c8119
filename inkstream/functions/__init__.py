"""Column expressions shared by the operators: text, JSON, hashing and time."""
