"""Column expressions shared by the jobs: rounding, dates, code tables and angles."""
