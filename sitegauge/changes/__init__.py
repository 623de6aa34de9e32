"""Batch jobs that apply corrections and change feeds to stored tables."""
