"""Readers for tables, directories, signals and images, and writers for job outputs."""
