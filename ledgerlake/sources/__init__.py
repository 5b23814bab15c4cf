"""Ways deliveries reach the lake: CSV files in a landing folder, or record tables."""
