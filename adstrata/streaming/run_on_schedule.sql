SELECT * EXCLUDE (silver_count) FROM {{resume_stored_layers}}
