"""Data sources and sinks: dumps, message logs and versioned tables."""
