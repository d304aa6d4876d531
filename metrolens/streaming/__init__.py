"""Incremental and streaming jobs that keep results current as deliveries arrive."""
