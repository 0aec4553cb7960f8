"""Column expressions shared by the operators: text, timestamps and calendar."""
