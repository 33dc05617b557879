"""Historical and point-in-time queries over closed and active satellite versions."""
