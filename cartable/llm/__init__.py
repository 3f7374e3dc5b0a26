"""Text corpus preparation for language model training. The entry points are in `jobs`."""
