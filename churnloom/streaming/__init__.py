"""File-source Structured Streaming jobs. Each resumes after a restart and never drops late-arriving rows."""
