"""Column expressions for the wire format, geospatial data, UTC time and measurement validation."""
