"""Preparing text and vectors for training language models, at the scale of a whole crawl."""
