"""Jobs that persist results: the six refresh stages and the end-to-end refresh pipeline."""
