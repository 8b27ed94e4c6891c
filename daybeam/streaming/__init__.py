"""Jobs that incrementally update stored tables as new files and batches arrive."""
