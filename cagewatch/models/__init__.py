"""Features and models that rank patrons beyond the fixed thresholds."""
