"""Jobs of (spark, data_dir) that read one raw export and compose operators end to end."""
