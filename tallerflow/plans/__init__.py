"""Named jobs over a data folder.

Each public function takes ``(spark, data_dir)`` (plus keyword parameters with
defaults) and returns a lazy DataFrame.  ``run_*`` functions additionally write
their tables to an output folder.
"""
