"""Multi-step jobs that take paths and table names and can be safely rerun after an interruption."""
