"""Buyer-facing features: catalog search, saved searches and the listing detail view."""
