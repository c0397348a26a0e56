"""Predefined corpus queries taking `(spark, data_dir)`, with equivalent SQL where possible."""
