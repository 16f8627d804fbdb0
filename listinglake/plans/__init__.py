"""Pipelines that orchestrate discovery, extraction and the bronze, silver and gold layers."""
