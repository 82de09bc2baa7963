"""The shop's jobs, one module per business area.

Each public job comes in two forms: an operator over DataFrames (for use in
larger pipelines) and a ``name(spark, data_dir)`` function that reads the
stored tables of ``data_dir`` and returns the result DataFrame.
"""
