"""Structured Streaming jobs that incrementally update warehouse tables from a landing directory.

Sources revise past dates and pulls arrive late, so the jobs accept all late data and use no watermarks. State that
would therefore grow without bound is stored in warehouse tables rather than in executor memory. Every write is
idempotent, which together with checkpointing ensures that a restart neither loses nor duplicates rows.

Each job returns a ``DataStreamWriter``. Pass it to ``landing.run_available_now`` to process the available files
and stop, or start it with your own trigger to keep it running.
"""
