"""Readers for tables and uploaded files, and result storage that prevents data loss when a job is interrupted."""
