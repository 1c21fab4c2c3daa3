"""The buildings, reviews and songs jobs and their reports, planned as DataFrames."""
