"""Structured Streaming versions of the export load and the weekly roll-up."""
