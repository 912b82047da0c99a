"""End-to-end jobs. Functions named after a job take ``(spark, folder)``: the
folder holds the input tables (``invoice_records``, ``export_files``,
``invoice_lines``, ``sku_weeks``, ``train_rows``, ``test_rows``) as Parquet.
Jobs that write tables write them under a fresh folder in the shared folder
named by ``spark.checkpoint.dir``.
"""
