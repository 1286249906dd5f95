"""Column expressions shared by batch and streaming jobs: ladders, distances, formats."""
