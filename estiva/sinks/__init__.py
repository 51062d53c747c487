"""Data sinks: versioned output folders, CSV files and load targets."""
