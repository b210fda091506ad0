"""Data profiling: column statistics, amount distributions and sketches."""
