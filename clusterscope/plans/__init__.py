"""Named jobs: each reads tables under a base folder and returns a DataFrame."""
