"""Incremental versions of the jobs, as Structured Streaming queries over plain Parquet tables.

Surveys arrive up to two years late and some dates are mistyped, so the jobs use no watermarks
and never drop late data. Each job keeps its checkpoint inside its output directory and
resumes from it without losing or duplicating rows.
"""
