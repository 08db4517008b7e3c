"""Market measures and the dashboard tables built from them."""
