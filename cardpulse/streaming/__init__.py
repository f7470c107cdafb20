"""Live mode on Structured Streaming: sources, stateful processors, chained queries and jobs."""
