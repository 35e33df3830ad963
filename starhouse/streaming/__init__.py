"""Structured Streaming loaders of the warehouse."""

from starhouse.streaming.loader import landing_stream, start_warehouse_stream

__all__ = ["landing_stream", "start_warehouse_stream"]
