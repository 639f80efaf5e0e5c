"""Raw data profiling: previews, samples, null counts, distributions and code frequencies."""
