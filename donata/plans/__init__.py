"""Whole jobs over a folder of tables.

``reports`` holds one function per report, each taking ``(spark, tables_dir)``
and returning a lazy DataFrame; ``report_sql`` states most of them as plain
SQL for testing; ``storage`` holds the jobs that write tables or files;
``report_job`` is the end-to-end batch job; ``workspace`` picks the shared
folder that report functions write to.
"""
