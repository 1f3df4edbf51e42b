"""Jobs that compose operators with reads, validation and writes."""
