"""Readers and writers: raw crawl output, curated snapshots, seed files, JSON list responses, text."""
