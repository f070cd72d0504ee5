"""Structured Streaming versions of the crawl jobs: lines arrive as files and tables stay current."""
