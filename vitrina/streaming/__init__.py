"""Structured Streaming jobs: write-log landing and the exchange-quote history.

Each job reads its log as a stream, drops replayed deliveries with a
streaming de-duplication on the request (or poll) id, and writes through a
checkpointed sink, so a stopped job resumes from its saved progress
without losing or repeating rows.
"""
