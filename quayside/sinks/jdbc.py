"""Relational targets over JDBC.

* :func:`create_table_if_absent` issues ``CREATE TABLE IF NOT EXISTS`` with
  the bounded text lengths, the primary key and the load-time default taken
  from the schema's field metadata (Spark's own table creation sets types
  only).
* :func:`append` is Spark's parallel JDBC write, batched, appending unless
  another mode is passed.
* :func:`atomic_load` writes the rows in parallel into a scratch table, checks
  the landed row count, and publishes them with one ``INSERT ... SELECT`` in a
  single transaction; the scratch table is dropped on every path. Spark's
  JDBC writer commits per partition, so a plain append that fails midway
  leaves the earlier partitions' rows behind; this does not.

Statements run on a connection opened by the driver's JVM, which needs the
database's JDBC driver on the classpath.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructType, TimestampNTZType, TimestampType

from quayside import schemas


def quote(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def _column_type(field) -> str:
    t = field.dataType
    if isinstance(t, StringType):
        n = field.metadata.get("max_length")
        return f"VARCHAR({n})" if n else "TEXT"
    if isinstance(t, IntegerType):
        return "INTEGER"
    if isinstance(t, LongType):
        return "BIGINT"
    if isinstance(t, (TimestampNTZType, TimestampType)):
        return "TIMESTAMP"
    raise TypeError(f"no column type for {t}")


def create_table_ddl(table: str, schema: StructType) -> str:
    cols = []
    for f in schema.fields:
        col = f"{quote(f.name)} {_column_type(f)}"
        if not f.nullable:
            col += " NOT NULL"
        if f.metadata.get("default") == schemas.LOAD_TIME:
            col += " DEFAULT CURRENT_TIMESTAMP"
        cols.append(col)
    key = schemas.primary_key(schema)
    if key:
        cols.append(f"PRIMARY KEY ({', '.join(quote(k) for k in key)})")
    return f"CREATE TABLE IF NOT EXISTS {quote(table)} ({', '.join(cols)})"


def _connect(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def execute(spark: SparkSession, url: str, properties: dict[str, str], *statements: str) -> None:
    """Run ``statements`` in one transaction on a driver-side connection."""
    conn = _connect(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.executeUpdate(sql)
            conn.commit()
        except BaseException:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def create_table_if_absent(spark: SparkSession, url: str, table: str, schema: StructType, properties: dict[str, str]) -> None:
    execute(spark, url, properties, create_table_ddl(table, schema))


def append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    mode: str = "append",
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Parallel batched JDBC write; no deduplication.

    Spark puts the table's name into its statements as it is, so it is quoted here, as it
    was when the table was created.
    """
    writer = df.write.mode(mode).option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.jdbc(url, quote(table), properties=properties)


def publish_statement(table: str, scratch: str, columns: list[str]) -> str:
    names = ", ".join(map(quote, columns))
    return f"INSERT INTO {quote(table)} ({names}) SELECT {names} FROM {quote(scratch)}"


def atomic_load(df: DataFrame, url: str, table: str, properties: dict[str, str], expected_rows: int) -> int:
    """Publish all rows of ``df`` into ``table`` or none of them.

    The rows land in a uniquely named scratch table first; when its count
    matches ``expected_rows`` (a retried task could have inserted twice),
    one ``INSERT ... SELECT`` publishes them. Constraint violations in the
    target (such as a repeated primary key) make that statement fail and roll
    back, and the error is raised.
    """
    spark = df.sparkSession
    scratch = f"{table}_load_{uuid.uuid4().hex[:12]}"
    try:
        append(df, url, scratch, properties, mode="errorifexists")
        landed = spark.read.jdbc(url, quote(scratch), properties=properties).count()
        if landed != expected_rows:
            raise RuntimeError(f"scratch table holds {landed} rows, expected {expected_rows}")
        execute(spark, url, properties, publish_statement(table, scratch, df.columns))
    finally:
        execute(spark, url, properties, f"DROP TABLE IF EXISTS {quote(scratch)}")
    return expected_rows
