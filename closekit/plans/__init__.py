"""End-to-end jobs of the close over a folder of input tables."""
