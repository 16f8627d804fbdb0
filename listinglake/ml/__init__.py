"""Feature engineering, models and model monitoring."""
