"""Machine learning models. Each can be fitted, saved, loaded and applied to new rows."""
