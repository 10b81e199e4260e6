"""Whole jobs: table loading, the report pack and its sinks."""
