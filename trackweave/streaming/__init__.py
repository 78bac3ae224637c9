"""The topic consumers as checkpointed Structured Streaming queries."""
