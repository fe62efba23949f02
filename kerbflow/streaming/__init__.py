"""Structured Streaming jobs. Each job resumes from its own checkpoint on restart."""
