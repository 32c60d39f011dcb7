"""Structured Streaming jobs that incrementally update stored tables as reviews arrive.

App store reviews can arrive months late and must still be processed, so no job uses a watermark.
State is kept in RocksDB or in stored tables, and every job resumes from its checkpoint directory
without data loss or duplicates.
"""
