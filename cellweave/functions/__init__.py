"""Column expressions, and the small numeric helpers that run inside tasks."""
