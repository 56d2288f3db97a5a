"""DataFrame-to-DataFrame operators, grouped by the part of the crawl loop they serve."""
