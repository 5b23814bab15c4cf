"""Jobs that move deliveries through the lake's layers and keep its control tables."""
