"""Data quality jobs on the source data: audits, estimates, monitoring and suggested corrections."""
