"""End-to-end jobs: each public function takes ``(spark, data_dir)``, reads the
raw tables under ``data_dir`` and returns the job's result DataFrame."""
