"""Column expressions for the domain rules, and the numeric helpers that run inside tasks."""
