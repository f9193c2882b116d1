"""Structured Streaming jobs over the visit log, friendships and the edit feed."""
