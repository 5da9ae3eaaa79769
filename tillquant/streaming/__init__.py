"""Structured Streaming jobs. Each writes its tables and checkpoint to one directory and resumes from it on restart."""
