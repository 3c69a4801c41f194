"""Jobs users run. Each public job takes ``(spark, base_dir, ...)``, reads the
captured tables under ``base_dir`` and returns a DataFrame."""
