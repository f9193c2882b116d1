"""Runnable queries: each reads the tables it needs from a folder and returns
the result DataFrame, ready to be written or collected by the caller."""
