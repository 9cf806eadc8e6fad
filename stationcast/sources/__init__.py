"""Readers of the landed tables and writers of the jobs' outputs."""
