"""Structured Streaming jobs that keep warehouse tables up to date without dropping late events.

Offline players can upload events weeks late, so no watermark could both bound the state and retain
every event. Per-event state is therefore stored in tables organized by day, and each micro-batch reads
only the days it affects. Every write uses the batch ID as its load ID, so replaying a batch after a
failure is idempotent.
"""
