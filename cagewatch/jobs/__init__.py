"""Scheduler entry points that read from sources and write to caller-specified stores."""
