"""The jobs: one function per published table or report.

Every public job takes ``(spark, root)``, where ``root`` is the folder that
holds the input tables as Parquet (``<root>/<table>.parquet``), and returns a
lazy DataFrame. Jobs that publish also have a ``write_*`` / ``run_*`` form
taking an output folder.
"""
