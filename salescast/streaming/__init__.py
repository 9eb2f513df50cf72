"""Streaming and incremental jobs: running monthly totals and continuous question answering."""
