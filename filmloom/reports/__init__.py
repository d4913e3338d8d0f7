"""Rankings, aggregate reports, statistics and chart data. Each takes a catalogue and returns a DataFrame."""
