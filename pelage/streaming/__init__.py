"""Structured Streaming jobs that keep tables up to date as photos and vectors arrive."""
