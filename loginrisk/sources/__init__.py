"""Readers and writers: the log, pending actions, settings and the stores."""
