"""Operators that turn crawled text into training data: extraction, filtering, deduplication, mixing, packing."""
