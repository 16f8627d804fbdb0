"""Silver layer curation: unit and currency normalization, change history and data quality."""
