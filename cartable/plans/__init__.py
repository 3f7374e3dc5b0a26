"""Transformations that build the lakehouse's bronze, silver and gold layers from the yearly sources."""
