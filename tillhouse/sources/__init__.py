"""The shop's source files and their declared schemas."""
