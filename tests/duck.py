"""A DuckDB connection that sees a data folder's tables under their names."""

import duckdb

TABLES = ["crash_records", "crash_csv_lines", "crash_messages", "crash_deliveries", "file_notices", "landed_files", "restaurant_csv_lines"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con
