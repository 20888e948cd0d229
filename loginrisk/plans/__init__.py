"""Runnable jobs: each reads the service's tables from a folder and returns a result."""
