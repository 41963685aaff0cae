"""End-to-end jobs: ``job(spark, base_dir)`` reads named tables below ``base_dir``.

Each job returns its result as a DataFrame. Jobs whose purpose includes
publishing a table write it below the shared checkpoint folder (see
``contrail.session``) and return the table as read back, so the answer is
exactly what a reader of the published table sees. Jobs with a reference
answer in SQL keep it next to the job as a module constant ``<JOB>_SQL``,
written for DuckDB over the same tables registered as views.
"""
