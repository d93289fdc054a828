"""Column expressions shared by the jobs: geo grid, distances, event time and text checks."""
