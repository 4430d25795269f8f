"""DataFrame operators: staging models, the mart, quality checks, sheet shaping, listing analytics and star tables."""
