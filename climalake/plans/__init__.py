"""Batch jobs that move data from the weather service through the lake into the warehouse."""
