"""Readers for the log, the relay manifest, the observatory lookup and text logs."""
