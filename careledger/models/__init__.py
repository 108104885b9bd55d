"""Data models: staging renames columns, intermediate applies business rules, and marts join the results."""
