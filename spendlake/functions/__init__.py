"""Column expressions shared by the reports, checks and merges."""
