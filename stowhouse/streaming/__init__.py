"""Incremental streaming jobs over a landing folder. Each run processes the new files and then stops."""
