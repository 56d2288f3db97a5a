"""Jobs over a folder of tables: each function takes ``(spark, base_dir)`` and returns a DataFrame.

Jobs that persist output write below :func:`crawlkit.session.new_output_dir`,
a fresh folder in the shared location named by ``spark.checkpoint.dir``.
"""
