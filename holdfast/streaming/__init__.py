"""Structured Streaming jobs and incremental batch merges that update results as new data arrives."""
