"""Model calibration against observed pool and loan performance."""
