"""Writers for published outputs: Parquet star, flat CSV, JDBC staging."""

from .files import write_csv, write_parquet_table

__all__ = ["write_csv", "write_parquet_table"]
