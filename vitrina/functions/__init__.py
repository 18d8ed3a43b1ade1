"""Column expressions shared by the jobs (text, bands, periods, ratios, parsing)."""
