"""End-to-end jobs over a folder of input tables.

Every public function here takes ``(spark, folder)``: the SparkSession and the folder that
holds the input tables as ``<name>.parquet``. It returns a DataFrame. Jobs that write
tables write them under a fresh run folder inside the session's shared checkpoint folder
(:func:`eventlens.session.run_dir`) and return what they wrote.
"""
