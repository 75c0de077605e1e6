"""Column expressions shared by the operators: parsing, validation, rules, time."""
