"""Structured Streaming versions of the jobs: the same results, kept
current while rows arrive, with progress and state in checkpoints so a
stopped job resumes without losing or repeating rows."""
