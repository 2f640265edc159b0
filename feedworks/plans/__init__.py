"""Runnable jobs: each reads the raw tables under a data folder and returns its result."""
