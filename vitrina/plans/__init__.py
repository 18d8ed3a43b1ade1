"""One module per dashboard subject; each public job takes (spark, data_dir)."""
