"""Data sources and sinks: the API, its archive, the lake and the warehouse."""
