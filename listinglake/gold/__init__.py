"""The gold layer: materialized reports and the star schema."""
