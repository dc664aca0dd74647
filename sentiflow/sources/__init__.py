"""Declared-schema readers for corpora, feeds, batch folders and streams."""
