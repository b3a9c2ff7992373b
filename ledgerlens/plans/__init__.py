"""Compositions of the operators: the warehouse model, named queries and the daily load."""
