"""Tools for trips that were sent more than once: history, near copies, reversals and screening."""
