"""Create, write, maintain and validate tables in the session catalog."""
