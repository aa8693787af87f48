"""Batch jobs that write tables.

Each job takes a source and an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
A job atomically replaces the tables from its previous run, and an interrupted job resumes where it left off (see
:class:`wardlens.sources.outputs.Run`). Read the output with :class:`wardlens.sources.outputs.PublishedTables`.
"""
