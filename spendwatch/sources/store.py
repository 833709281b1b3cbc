"""The stored transactions table: creation, reading, appending and layouts.

The table can live as a Parquet folder, as a catalog table or in a database
reached over JDBC; :class:`StoredTable` gives the jobs one interface to all
three. Appends are plain inserts: nothing is updated in place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.functions.storage import utc_text

# Database inserts are sent in batches of at most this many rows.
JDBC_BATCH_ROWS = 500

TABLE_DDL_COLUMNS = f"""
    {S.KEY} STRING NOT NULL,
    {S.CUSTOMER} STRING NOT NULL,
    {S.TIME} TIMESTAMP NOT NULL,
    {S.AMOUNT} DECIMAL(12,2),
    {S.MERCHANT} STRING,
    {S.STATUS} STRING,
    {S.FLAG} BOOLEAN NOT NULL DEFAULT false
"""


def conform(df: DataFrame) -> DataFrame:
    """Select the stored columns in table order, cast to the stored types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.STORED_SCHEMA.fields])


@dataclass
class StoredTable:
    """Where the stored transactions live: a Parquet ``path``, a catalog ``name`` or a JDBC ``url``."""

    spark: SparkSession
    path: str | None = None
    name: str | None = None
    url: str | None = None
    jdbc_table: str | None = None
    jdbc_properties: dict = field(default_factory=dict)
    batch_rows: int = JDBC_BATCH_ROWS
    # Parallel JDBC reads: partitionColumn, lowerBound, upperBound and
    # numPartitions, so a large stored table is not read through one
    # connection into one task.
    jdbc_read_options: dict = field(default_factory=dict)

    def read(self) -> DataFrame:
        if self.url:
            reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", self.jdbc_table)
            for key, value in {**self.jdbc_properties, **self.jdbc_read_options}.items():
                reader = reader.option(key, value)
            return conform(reader.load())
        if self.name:
            return conform(self.spark.table(self.name))
        return conform(self.spark.read.schema(S.STORED_SCHEMA).parquet(self.path))

    def append(self, rows: DataFrame) -> None:
        """Insert ``rows`` (already in stored form)."""
        rows = conform(rows)
        if self.url:
            (
                rows.write.option("batchsize", self.batch_rows)
                .mode("append")
                .jdbc(self.url, self.jdbc_table, properties=self.jdbc_properties)
            )
        elif self.name:
            rows.write.insertInto(self.name)
        else:
            rows.write.mode("append").parquet(self.path)

    def refresh(self) -> None:
        if self.name:
            self.spark.catalog.refreshTable(self.name)


def parquet_table(spark: SparkSession, path: str, seed: DataFrame | None = None) -> StoredTable:
    """A Parquet-folder table at ``path``, created empty (or from ``seed`` rows) when absent."""
    table = StoredTable(spark, path=path)
    start = conform(seed) if seed is not None else spark.createDataFrame([], S.STORED_SCHEMA)
    # "ignore" writes nothing when the table is already there.
    start.write.mode("ignore").parquet(path)
    return table


# Parquet tables accept NOT NULL but do not keep or enforce it, so the rules
# are also recorded as table properties, where loads and audits read them.
REQUIRED_PROPERTY = "spendwatch.required_columns"
UNIQUE_PROPERTY = "spendwatch.unique_key"


def create_transactions_table(spark: SparkSession, name: str, location: str | None = None) -> DataFrame:
    """Create the stored-transactions catalog table unless it exists; describe its columns.

    An existing table keeps its rows and definition. The present-value and
    unique-id rules are kept as table properties for loads to enforce.
    Output: ``position, column_name, data_type, nullable``, in table order.
    """
    where = f" LOCATION '{location}'" if location else ""
    required = ",".join([S.KEY, S.CUSTOMER, S.TIME, S.FLAG])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({TABLE_DDL_COLUMNS}) USING parquet{where} "
        f"TBLPROPERTIES ('{REQUIRED_PROPERTY}' = '{required}', '{UNIQUE_PROPERTY}' = '{S.KEY}')"
    )
    return describe_table(spark, name)


def table_rules(spark: SparkSession, name: str) -> dict:
    """The rules a catalog table records: ``{"required": [...], "unique": [...]}``."""
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    split = lambda v: [c for c in (v or "").split(",") if c]
    return {"required": split(props.get(REQUIRED_PROPERTY)), "unique": split(props.get(UNIQUE_PROPERTY))}


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """``position, column_name, data_type, nullable`` of a catalog table, per its recorded rules."""
    required = set(table_rules(spark, name)["required"])
    rows = [
        (i + 1, c.name, c.dataType, bool(c.nullable) and c.name not in required)
        for i, c in enumerate(spark.catalog.listColumns(name))
    ]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def json_records(stored: DataFrame) -> DataFrame:
    """One JSON object per stored row: ``id_transaccion, record``.

    Keys are the seven column names and NULL fields stay as ``null``;
    ``fecha_hora`` is ``yyyy-MM-dd HH:mm:ss`` in UTC; the amount is a JSON number.
    """
    fields = [
        F.col(S.KEY),
        F.col(S.CUSTOMER),
        utc_text(S.TIME).alias(S.TIME),
        F.col(S.AMOUNT),
        F.col(S.MERCHANT),
        F.col(S.STATUS),
        F.col(S.FLAG),
    ]
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return stored.select(S.KEY, record.alias("record"))


def write_customer_time_layout(stored: DataFrame, path: str, files: int | None = None) -> None:
    """Rewrite the table range-partitioned on (customer, time, id) and sorted within files.

    Each file holds a contiguous slice of customers and times, so Parquet
    min/max statistics let a reader of one customer skip every other file's
    row groups. Range bounds come from a sample of the keys, so a customer
    with a large share of rows spreads over several files instead of one.
    """
    n = files or int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [S.CUSTOMER, S.TIME, S.KEY]
    (
        conform(stored)
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .parquet(path)
    )


def write_status_layout(stored: DataFrame, path: str) -> None:
    """Rewrite the table partitioned into one folder per status (NULL is its own folder).

    Written without a shuffle: each task writes its rows of each status, so
    the dominant status costs no single task more than its input split.
    """
    # Replace the whole folder even where the session only overwrites partitions that are written.
    writer = conform(stored).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(S.STATUS).parquet(path)


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by either layout back in stored column order and types."""
    return conform(spark.read.schema(S.STORED_SCHEMA).parquet(path))


def customer_history(stored: DataFrame, customer: str, start=None, end=None) -> DataFrame:
    """One customer's rows (exact text) with ``start <= fecha_hora < end``, in time then id order."""
    rows = stored.where(F.col(S.CUSTOMER) == customer)
    if start is not None:
        rows = rows.where(F.col(S.TIME) >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col(S.TIME) < F.lit(end))
    return conform(rows).orderBy(S.TIME, S.KEY)


def by_status(stored: DataFrame, status: str) -> DataFrame:
    """Rows whose status equals ``status`` exactly; NULL status matches nothing."""
    return conform(stored.where(F.col(S.STATUS) == status))
