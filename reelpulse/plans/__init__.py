"""Report, timeline, data-check and analysis plans."""
