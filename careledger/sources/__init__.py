"""Reading raw tables and export files, and storing results."""
