"""Structured Streaming jobs over the feed and the post crawl."""
