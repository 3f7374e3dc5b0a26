"""Data quality audits for source errors and the impact of silver and gold joins on metrics."""
