"""End-to-end jobs over a folder of project tables.

Each public job takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` and returns a lazy DataFrame (or writes its outputs
under the session's shared checkpoint folder and returns the final table).
"""
