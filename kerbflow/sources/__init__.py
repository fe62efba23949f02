"""Data sources and sinks: topics, the data lake, versioned tables and the warehouse."""
