"""End-to-end jobs. Each reads from an input location, writes to an output location and is safe to rerun."""
