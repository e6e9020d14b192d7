"""Structured Streaming jobs: landing files, the daily history and weekly store sales.

Every sink is an idempotent ``foreachBatch`` writer: a batch replayed after a
restart is recognised or replaces its own output, so together with the
checkpointed source offsets each input row counts once.
"""
