"""Reusable DataFrame operators: windows, rankings, arrival order, sequences,
joins, graphs and sketches."""
