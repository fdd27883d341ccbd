"""Structured Streaming jobs that update tables incrementally as Parquet files arrive.

Each job stores its checkpoint and tables in ``output_dir``, and resumes when restarted with the same directory.
By default it processes all available files and stops; ``trigger={"processingTime": "1 minute"}`` keeps it running.
Source paths use brace glob patterns so that a table can be either a single file or a directory.
"""

AVAILABLE_NOW_TRIGGER = {"availableNow": True}
# Process a backlog in micro-batches of this size so that an interruption loses only the current batch's progress.
FILES_PER_BATCH = 1000
