"""Jobs over a folder of device tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; jobs that produce datasets also write
them below the shared working folder.
"""
