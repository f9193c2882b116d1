"""Readers for the social-network tables, landing lines and report writers."""
