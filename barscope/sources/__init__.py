"""Readers of raw bar loads, share counts and relational extracts."""
