"""Continuous forms of the jobs, on Structured Streaming.

Rows may arrive in any order and any split into batches, hours or days late.
No row is ever dropped for lateness: anchored deduplication and unbounded
lookback mean a late row can change earlier results, so these leave as signed
changes, and each batch reads and writes only the part of the state that it changes.
"""
