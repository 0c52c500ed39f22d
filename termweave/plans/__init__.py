"""End-to-end jobs: each reads the service tables from a folder and returns a DataFrame."""
