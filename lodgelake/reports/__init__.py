"""Reports on offers, hotels and deliveries. Reports read DataFrames and never modify tables."""
