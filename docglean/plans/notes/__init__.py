"""Scrape, report on, search and classify each product's release notes."""
