"""Structured Streaming: topic sources, record decoders and sinks."""
