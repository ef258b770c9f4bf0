"""Export orders and reports for downstream services and analysts."""
