"""Structured Streaming jobs.  Each takes a streaming DataFrame, writes to an
output table and keeps its progress (and any state) in a checkpoint folder,
so a stopped query resumes where it left off."""
