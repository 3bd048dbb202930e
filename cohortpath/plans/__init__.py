"""The reports: each composed from operators into one lazy plan, with a job per report."""
