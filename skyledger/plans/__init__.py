"""Named queries over a folder of exported tables.

Each query is a function of `(spark, folder)` that returns a DataFrame. The input folder is
read-only: queries that write operate on copies in a new working directory and return the written
data. Queries that only need the store and report tables also accept a warehouse root folder.

Where a query can be expressed in plain SQL, an adjacent `..._SQL` constant holds a DuckDB reference
implementation, written for clarity rather than scale. The tests compare each query against it. If
generated IDs, estimates or predictions can vary, the SQL covers only the deterministic part.
"""
