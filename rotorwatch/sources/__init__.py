"""Data sources and sinks: input files, streaming inboxes and warehouse tables."""
