"""Relational tables over JDBC, read and written by the executors in parallel."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, Row, SparkSession
from pyspark.sql.functions import concat, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from tickweave.operators.columns import conform_to_schema
from tickweave.settings import require_settings, get_section
from tickweave.sources.files import create_local_dataframe

log = logging.getLogger(__name__)

DEFAULT_CONNECTIONS = 8
_EMBEDDED_URL_PREFIX = "jdbc:derby:memory:"
_STAGING_ATTEMPTS = 3
_STAGED_ROW = "staged_row"


@dataclass(frozen=True)
class ReadPartitioning:
    """Column and bounds for splitting a JDBC read evenly. Out-of-range rows go to the first or last partition."""

    column: str
    lower: int | str
    upper: int | str


@dataclass(frozen=True)
class Index:
    """A table index, named ``<table>_<suffix>``."""

    suffix: str
    columns: Sequence[str]
    unique: bool = False


def embedded_settings(spark: SparkSession, name: str = "tickweave") -> dict[str, str]:
    """Return settings for an in-memory Derby database in the driver JVM, which executors can reach only in local mode."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return {"jdbc.url": f"{_EMBEDDED_URL_PREFIX}{name};create=true"}


@dataclass(frozen=True)
class Database:
    """A database client configured with Spark JDBC data source options."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(
        cls, spark: SparkSession, settings: Mapping[str, str]
    ) -> Database:
        """Create a client, passing all ``jdbc.*`` settings through as JDBC options.

        Requires ``jdbc.url`` and, unless the database is embedded, ``jdbc.user`` and ``jdbc.password``.
        """
        is_embedded = settings.get("jdbc.url", "").startswith(_EMBEDDED_URL_PREFIX)
        require_settings(
            settings,
            "jdbc.url",
            *(() if is_embedded else ("jdbc.user", "jdbc.password")),
        )
        defaults = {
            "numPartitions": str(DEFAULT_CONNECTIONS),
            "fetchsize": "10000",
            "batchsize": "10000",
        }
        return cls(spark, defaults | get_section(settings, "jdbc."))

    def exists(self, table: str) -> bool:
        """Return whether the table can be queried. Raises if the database is unreachable."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            try:
                jdbc_statement.executeQuery(self._dialect().getTableExistsQuery(table))
            except Py4JJavaError:
                return False
        return True

    def define(
        self,
        table: str,
        schema: StructType | str,
        column_types: str | None = None,
        indexes: Sequence[Index] = (),
    ) -> StructType:
        """Create the table with its indexes if it does not exist, and return its actual schema in the database."""
        if not self.exists(table):
            writer = self._writer(
                create_local_dataframe(self.spark, [], schema), table
            ).mode("ignore")
            (
                writer.option("createTableColumnTypes", column_types)
                if column_types
                else writer
            ).save()
            self._execute(*(self._create_index(table, index) for index in indexes))
        return self.read(table).schema

    def read(
        self, table: str, partitioning: ReadPartitioning | None = None
    ) -> DataFrame:
        """Read the table, pushing filters and projections down to the database."""
        reader = self._reader().option("dbtable", table)
        if partitioning:
            reader = reader.options(
                partitionColumn=partitioning.column,
                lowerBound=partitioning.lower,
                upperBound=partitioning.upper,
            )
        df = reader.load()
        # The database cannot compare CLOBs, so wrap them in an expression to prevent predicate pushdown.
        clob_columns = [
            field.name
            for field in df.schema
            if field.metadata.get("jdbcClientType") == "CLOB"
        ]
        return df.withColumns({name: concat(name, lit("")) for name in clob_columns})

    def append(self, df: DataFrame, table: str, key: Sequence[str] = ()) -> None:
        """Atomically append rows to an existing table. If ``key`` is given, skip rows whose key is already in it."""
        with self._staged(df, table) as insert_sql:
            key_condition = " AND ".join(
                f"held.{name} = staged.{name}" for name in map(self._quoted, key)
            )
            self._execute(
                f"{insert_sql} WHERE NOT EXISTS (SELECT 1 FROM {table} held WHERE {key_condition})"
                if key
                else insert_sql
            )

    def replace(self, df: DataFrame, table: str) -> None:
        """Replace the rows of an existing table in one transaction, keeping its columns, indexes and grants."""
        with self._staged(df, table) as insert_sql:
            self._execute(f"DELETE FROM {table}", insert_sql)

    def row_count(self, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return int(self._ask(f"SELECT COUNT(*) AS row_count FROM {table}")[0])

    def even_split(self, table: str, column: str) -> ReadPartitioning | None:
        """Return a partitioning over the full range of a numeric or time column, or None if it has no non-null values."""
        lower_bound, upper_bound = self._ask(
            f'SELECT MIN("{column}") AS lowest, MAX("{column}") AS highest FROM {table}'
        )
        return (
            None
            if lower_bound is None
            else ReadPartitioning(column, str(lower_bound), str(upper_bound))
        )

    @contextmanager
    def _staged(self, df: DataFrame, table: str) -> Iterator[str]:
        """Write ``df`` from the executors to a staging table and yield the INSERT that copies it into ``table``.

        A task that is retried after committing writes its rows twice. Each row gets an ID so that the database can
        detect these duplicates, in which case the write is retried. Columns missing from ``df`` keep their defaults.
        """
        conformed_df = conform_to_schema(df, self.read(table).schema, table).select(
            *df.columns
        )
        numbered_df = conformed_df.withColumn(
            _STAGED_ROW, monotonically_increasing_id()
        )
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        row_id_column = self._quoted(_STAGED_ROW)
        columns = ", ".join(map(self._quoted, conformed_df.columns))
        self._execute(
            f"CREATE TABLE {staging_table} AS SELECT {columns} FROM {table} WITH NO DATA",
            f"ALTER TABLE {staging_table} ADD COLUMN {row_id_column} BIGINT",
        )
        try:
            for _ in range(_STAGING_ATTEMPTS):
                self._writer(numbered_df, staging_table).mode("append").save()
                if (
                    self.row_count(staging_table)
                    == self._ask(
                        f"SELECT COUNT(DISTINCT {row_id_column}) AS sent FROM {staging_table}"
                    )[0]
                ):
                    break
                log.warning("a retried task doubled rows on their way to %s", table)
                self._execute(f"DELETE FROM {staging_table}")
            else:
                raise RuntimeError(
                    f"the rows for {table} could not be written exactly once"
                )
            yield f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table} staged"
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _create_index(self, table: str, index: Index) -> str:
        name = f"{table.rpartition('.')[2]}_{index.suffix}"
        columns = ", ".join(map(self._quoted, index.columns))
        return f"CREATE {'UNIQUE ' * index.unique}INDEX {name} ON {table} ({columns})"

    def _execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    for sql in statements:
                        jdbc_statement.executeLargeUpdate(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connection(self) -> closing:
        """Open a connection using the same connection factory as Spark's JDBC data source."""
        jvm = self.spark._jvm
        options = jvm.PythonUtils.toScalaMap({**self.options, "dbtable": "none"})
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            options
        )
        return closing(self._dialect().createConnectionFactory(jdbc_options).apply(-1))

    def _quoted(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )

    def _ask(self, query: str) -> Row:
        return self._reader().option("query", query).load().first()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self.options)

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        return df.write.format("jdbc").options(**self.options, dbtable=table)
