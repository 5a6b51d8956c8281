"""DataFrame operators: scoring, statistics and monitoring reports."""
