"""Jobs that compose the operators with the table store: the full batch
refresh, the replay from bronze, and the per-batch delta maintenance that the
incremental (streaming) job reuses."""
