"""Jobs: each function reads the raw tables under a folder and returns the
result DataFrame of one report, alert or table."""
