"""Jobs: compositions of operators that read the sales tables and write results.

Each module offers lazy builders (DataFrame in, DataFrame out) and a ``run_*``
job that writes its tables, plus query functions of ``(spark, folder)`` that
read ``<folder>/sales_raw.parquet`` (and other tables) and return one result.
"""
