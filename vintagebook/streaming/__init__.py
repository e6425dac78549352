"""Structured Streaming jobs that keep the report tables current as closing
files land, with checkpointed progress so a restart neither loses nor
double-counts rows."""
