"""User-facing reports and marts, as pure functions from DataFrames to a DataFrame."""
