"""Models trained on cleaned trips: tariffs, durations, tips, demand, zone clustering and anomaly detection."""
