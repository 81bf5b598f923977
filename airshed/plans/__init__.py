"""Jobs: each reads the raw tables of a data set folder and returns its result DataFrame.

Every job takes ``(spark, root)``, where ``root`` is the folder of raw
tables, plus keyword options.  Jobs that must write tables or reports put
them under ``out`` (by default a folder of the shared workspace, see
:mod:`airshed.workspace`).
"""
