"""End-to-end jobs: each takes DataFrames and an output location, writes its output and returns its result."""
