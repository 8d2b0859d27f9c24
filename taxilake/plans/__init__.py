"""Runnable jobs and queries: each takes a session and the folder holding the input
tables, builds the plan from the operators and returns a DataFrame."""
