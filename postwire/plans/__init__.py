"""Runnable jobs: each takes a session and the folder holding the tables."""
