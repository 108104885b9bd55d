"""End-to-end daily jobs. Each publishes all its tables in a single commit, so it is safe to rerun."""
