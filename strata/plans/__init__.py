"""The warehouse: silver and gold transforms, reports, checks and load jobs."""
