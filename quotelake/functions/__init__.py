"""Column expressions shared by the jobs: time handling, JSON values, symbol text."""
