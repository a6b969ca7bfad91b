"""Models fitted to the readings: forecasting, calibration, city clustering and fault detection."""
