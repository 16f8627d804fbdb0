"""Ingestion of fetched pages and landed JSON into the bronze and silver layers."""
