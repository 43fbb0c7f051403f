"""Table transforms over readings, orders and locations."""
