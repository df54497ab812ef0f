"""Jobs that write tables: the full build, snapshots and incremental updates."""
