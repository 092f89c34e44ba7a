"""End-to-end jobs that read inputs, apply operators, save results and report quarantined rows."""
