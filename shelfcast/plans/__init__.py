"""End-to-end jobs.  Each public job takes ``(spark, base_dir)`` — the folder that
holds the chain's tables — and returns a DataFrame; lower-level ``*_frame``
builders take already loaded tables so jobs can share them."""
