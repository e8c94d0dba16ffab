"""Feature tables maintained by Structured Streaming queries."""
