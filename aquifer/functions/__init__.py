"""Column expressions shared by the operators: local time, money, labels and text."""
