"""Crawl jobs: requests, fetch outcomes, the link graph and page change tracking."""
