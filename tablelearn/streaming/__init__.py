"""Structured Streaming jobs.

Each run processes all files added since the last run with the same ``output_dir``, in bounded
micro-batches, and returns the stored result. A run can be interrupted at any point: the next one
resumes without losing or double-counting rows. There are no watermarks, so late data is never dropped.
"""
