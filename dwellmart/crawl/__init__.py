"""Processing of crawled pages: HTML extraction, link discovery and crawl monitoring."""
