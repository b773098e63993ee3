"""Readers and writers for the tables and streams the jobs consume and produce."""
