"""Column expressions shared by the jobs: CSV, numbers, line protocol, time, series kinds."""
