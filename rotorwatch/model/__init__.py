"""The three-class maintenance model: MLlib training, persistence and analysis."""
