"""DataFrame operators: curation, gates, quality checks, merges, reports and log handling."""
