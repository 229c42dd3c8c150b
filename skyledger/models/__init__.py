"""Models fitted to the stored historical data."""
