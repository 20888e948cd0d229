"""Structured Streaming jobs: sessions from arriving log lines, deduplicated
pending actions and verdicts for arriving actions.

Every stream writes through ``foreachBatch`` into folders keyed by batch id,
overwriting that batch's folder, so a batch replayed after a failure
replaces its own output instead of duplicating it; the checkpoint records
which batches are done, so a restart neither loses nor repeats input.
"""
