"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.sources.csv_files import csv_reader
from tillwatch.sources.locations import HadoopPath, OutputVersion
from tillwatch.sources.stored import TransactionalTable

WEIGHTS_SCHEMA = """
    kernel_1 ARRAY<ARRAY<DOUBLE>>, bias_1 ARRAY<DOUBLE>,
    kernel_2 ARRAY<ARRAY<DOUBLE>>, bias_2 ARRAY<DOUBLE>,
    kernel_3 ARRAY<ARRAY<DOUBLE>>, bias_3 ARRAY<DOUBLE>,
    dense_kernel ARRAY<DOUBLE>, dense_bias DOUBLE"""

SCHEMAS = {
    "lake_payments": """
        txn_id BIGINT, txn_date TIMESTAMP_NTZ, merchant_id BIGINT, tpv DECIMAL(18,2),
        status STRING, txn_type STRING""",
    "live_payments": """
        txn_id BIGINT, txn_date TIMESTAMP_NTZ, merchant_id BIGINT, amount DECIMAL(18,2),
        tip DECIMAL(18,2), status STRING, txn_type STRING, recorded_at TIMESTAMP_NTZ""",
    "merchants": "merchant_id BIGINT, client STRING",
    "registry": "client STRING, series_id STRING, model_name STRING",
    "watchlist": "client STRING",
    "client_series": "client STRING, txn_date TIMESTAMP_NTZ, tpv DECIMAL(18,2)",
    "forecast_history": """
        row_id BIGINT, series_id STRING, txn_date TIMESTAMP_NTZ, tpv_predict DOUBLE,
        tpv_real DOUBLE, run_at TIMESTAMP_NTZ""",
    "forecast_models": f"model_name STRING, {WEIGHTS_SCHEMA}",
    "saved_scalers": """
        series_id STRING, lag_14_min DOUBLE, lag_14_max DOUBLE, lag_7_min DOUBLE, lag_7_max DOUBLE,
        lag_1_min DOUBLE, lag_1_max DOUBLE, tpv_min DOUBLE, tpv_max DOUBLE""",
    "prepared_features": """
        row_id BIGINT, series_id STRING, txn_date TIMESTAMP_NTZ, lag_14 DOUBLE, lag_7 DOUBLE,
        lag_1 DOUBLE, tpv_real DOUBLE""",
    "known_incidents": """
        incident_id BIGINT, series_id STRING, client STRING, started_at TIMESTAMP_NTZ,
        ended_at TIMESTAMP_NTZ, kind STRING""",
}

# These are edited by hand, so their CSV fields may contain line breaks. The other tables are read
# as splittable files.
MANUALLY_MAINTAINED_TABLES = {"merchants", "registry", "watchlist", "known_incidents"}


class InputTables:
    """Expose the input tables as lazily loaded attributes.

    Each table is read from the first source that exists: a job's output ``<folder>/<name>``,
    ``<name>.parquet``, or ``<name>.csv`` with the declared columns in order. To override a table,
    pass it as a keyword argument, as in ``InputTables(spark, folder, registry=df)``.
    """

    def __init__(self, spark: SparkSession, folder: str, **overrides: DataFrame):
        unknown_tables = overrides.keys() - SCHEMAS.keys()
        if unknown_tables:
            raise ValueError(f"Unknown tables: {', '.join(sorted(unknown_tables))}")
        self.spark = spark
        self.folder = folder
        self._frames = overrides

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def replacing(self, **overrides: DataFrame) -> InputTables:
        return InputTables(self.spark, self.folder, **{**self._frames, **overrides})

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run Spark SQL that references tables as ``{merchants}`` and parameters as ``:start``."""
        referenced_tables = {
            name: getattr(self, name) for name in SCHEMAS if f"{{{name}}}" in query
        }
        return self.spark.sql(query, args=parameters, **referenced_tables)

    def _read(self, name: str) -> DataFrame:
        folder = HadoopPath(self.spark, self.folder)
        schema = SCHEMAS[name]
        if OutputVersion.newest(folder / name):
            stored_df = TransactionalTable(self.spark, (folder / name).path).read()
            fields = StructType.fromDDL(schema)
            return stored_df.select(
                [stored_df[field.name].cast(field.dataType) for field in fields]
            )
        parquet_path = folder / f"{name}.parquet"
        csv_path = folder / f"{name}.csv"
        if not parquet_path.exists() and csv_path.exists():
            return (
                csv_reader(self.spark, name in MANUALLY_MAINTAINED_TABLES)
                .schema(schema)
                .load(csv_path.path)
            )
        return self.spark.read.schema(schema).parquet(parquet_path.path)
