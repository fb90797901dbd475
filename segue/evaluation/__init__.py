"""Model evaluation: exact leave-one-out, time-based splits and recommendation diagnostics."""
