"""DataFrame-to-DataFrame operators: versions, rules, checks, analytics, generators."""
