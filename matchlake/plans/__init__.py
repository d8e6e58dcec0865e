"""Compositions of operators: the warehouse models, the cleaning job, the daily load."""
