"""Column expressions shared by all jobs: dates, amounts, names and seeded random sampling."""
