"""SQL database connectors for JDBC URLs and SQLite files."""

from __future__ import annotations

import re
import sqlite3
from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidymill.arrow_types import arrow_schema
from tidymill.functions.columns import as_column

# Spark config key for the default database URL, used by jobs that do not specify one.
DATABASE_SETTING = "spark.tidymill.database.url"

_STANDARD_TYPES = (
    (IntegralType, "BIGINT"),
    ((FloatType, DoubleType), "DOUBLE PRECISION"),
    (BooleanType, "BOOLEAN"),
    (DateType, "DATE"),
    (TimestampNTZType, "TIMESTAMP"),
)
_LONG_TEXT_TYPES = {
    "derby": "CLOB",
    "db2": "CLOB",
    "h2": "CLOB",
    "mysql": "LONGTEXT",
    "sqlserver": "NVARCHAR(MAX)",
}
_RENAME_TABLE_TEMPLATES = {
    "derby": "RENAME TABLE {} TO {}",
    "db2": "RENAME TABLE {} TO {}",
    "sqlserver": "EXEC sp_rename '{}', '{}'",
}


class Database(ABC):
    """Base SQL connector. Statements run on one connection; table data is always read and written by Spark tasks."""

    text_type = "TEXT"
    rename_template = "ALTER TABLE {} RENAME TO {}"
    remainder_template = "{} % {}"

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def column_type(self, data_type: DataType) -> str:
        for spark_types, sql_type in (*_STANDARD_TYPES, (StringType, self.text_type)):
            if isinstance(data_type, spark_types):
                return sql_type
        raise TypeError(f"a SQL table cannot hold {data_type.simpleString()}")

    @abstractmethod
    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""

    @abstractmethod
    def fetch_integer_rows(self, query: str) -> list[tuple[int, ...]]:
        """Fetch a small result set of integers to the driver, converting nulls to 0."""

    def fetch_integers(self, query: str) -> tuple[int, ...]:
        """Fetch the result of a single-row integer query, converting nulls to 0."""
        return self.fetch_integer_rows(query)[0]

    @abstractmethod
    def result_schema(self, query: str) -> StructType:
        """Return the schema of a query's result, even if the result is empty."""

    @abstractmethod
    def has_table(self, table: str) -> bool:
        """Return whether the table exists, ignoring case."""

    @abstractmethod
    def read(
        self, query: str, predicates: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read the columns in `schema` from the query result, with one partition per predicate."""

    @abstractmethod
    def append(self, df: DataFrame, table: str) -> None:
        """Insert the rows, with one transaction per task."""


class JdbcDatabase(Database):
    """JDBC connector. The driver JAR must be on Spark's classpath, and credentials are passed in the URL."""

    def __init__(self, spark: SparkSession, url: str, max_writers: int = 32) -> None:
        super().__init__(spark)
        self.url = url
        self.most_writers = max_writers
        dialect = url.split(":")[1]
        self.text_type = _LONG_TEXT_TYPES.get(dialect, self.text_type)
        self.rename_template = _RENAME_TABLE_TEMPLATES.get(
            dialect, self.rename_template
        )
        if dialect not in ("sqlserver", "sqlite"):
            self.remainder_template = "MOD({}, {})"

    def execute(self, *statements: str) -> None:
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def fetch_integer_rows(self, query: str) -> list[tuple[int, ...]]:
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(query)
            rows = []
            column_indices = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append(tuple(map(result_set.getLong, column_indices)))
            return rows

    def result_schema(self, query: str) -> StructType:
        with self._connect() as connection:
            stores_uppercase = connection.getMetaData().storesUpperCaseIdentifiers()
        jdbc_schema = self.spark.read.jdbc(self.url, f"({query}) q").schema
        names = [
            name.lower() if stores_uppercase and name.isupper() else name
            for name in jdbc_schema.names
        ]
        return StructType(
            [
                StructField(name, field.dataType)
                for name, field in zip(names, jdbc_schema)
            ]
        )

    def has_table(self, table: str) -> bool:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            for candidate_name in {table, table.upper(), table.lower()}:
                tables = metadata.getTables(
                    connection.getCatalog(),
                    connection.getSchema(),
                    candidate_name,
                    None,
                )
                while tables.next():
                    if tables.getString("TABLE_NAME") == candidate_name:
                        return True
        return False

    def read(
        self, query: str, predicates: Sequence[str], schema: StructType
    ) -> DataFrame:
        # Disable predicate pushdown: databases use their own collations, and some cannot compare long text types.
        df = self.spark.read.jdbc(
            self.url,
            f"({query}) q",
            predicates=list(predicates),
            properties={"pushDownPredicate": "false"},
        )
        return _cast_to(df, schema)

    def append(self, df: DataFrame, table: str) -> None:
        df.write.option("numPartitions", self.most_writers).jdbc(
            self.url, table, mode="append"
        )

    def _connect(self) -> closing:
        return closing(self.spark._jvm.java.sql.DriverManager.getConnection(self.url))


class SqliteDatabase(Database):
    """SQLite connector. On a cluster, the file must be on a mount shared by all executors, with working file locks."""

    def __init__(
        self, spark: SparkSession, path: str, lock_wait_seconds: float = 3600
    ) -> None:
        super().__init__(spark)
        self.path = Path(path).absolute()
        self.lock_wait_seconds = lock_wait_seconds

    def execute(self, *statements: str) -> None:
        self.path.parent.mkdir(parents=True, exist_ok=True)
        with closing(self._connector("rwc")()) as connection, connection:
            # Without this pragma, a view that references a dropped table blocks renaming the replacement table.
            for statement in (
                "PRAGMA legacy_alter_table = ON",
                "BEGIN IMMEDIATE",
                *statements,
            ):
                connection.execute(statement)

    def fetch_integer_rows(self, query: str) -> list[tuple[int, ...]]:
        with closing(self._connector("ro")()) as connection:
            return [
                tuple(int(value or 0) for value in row)
                for row in connection.execute(query)
            ]

    def result_schema(self, query: str) -> StructType:
        """Infer each column's widest value type, since SQLite is dynamically typed. Default to string if all null."""
        with closing(self._connector("ro")()) as connection:
            names = [
                name
                for name, *_ in connection.execute(
                    f"SELECT * FROM ({query}) q LIMIT 0"
                ).description
            ]
        types = {
            "null": StringType(),
            "integer": LongType(),
            "real": DoubleType(),
            "text": StringType(),
        }
        rank_cases = " ".join(
            f"WHEN '{sqlite_type}' THEN {rank}"
            for rank, sqlite_type in enumerate(types)
        )
        max_rank_exprs = ", ".join(
            f"MAX(CASE typeof({_qualify_column(name)}) {rank_cases} END)"
            for name in names
        )
        max_ranks = self.fetch_integers(f"SELECT {max_rank_exprs} FROM ({query}) q")
        return StructType(
            [
                StructField(name, [*types.values()][rank])
                for name, rank in zip(names, max_ranks)
            ]
        )

    def has_table(self, table: str) -> bool:
        if not self.path.exists():
            return False
        with closing(self._connector("ro")()) as connection:
            return bool(
                connection.execute(
                    "SELECT 1 FROM pragma_table_info(?)", [table]
                ).fetchall()
            )

    def read(
        self, query: str, predicates: Sequence[str], schema: StructType
    ) -> DataFrame:
        storage_schema = self._stored_as(schema)
        connect = self._connector("ro")
        batch_schema = arrow_schema(storage_schema)
        select_list = ", ".join(
            (
                f"CAST({_qualify_column(field.name)} AS TEXT)"
                if field.type == pa.string()
                else _qualify_column(field.name)
            )
            for field in batch_schema
        )
        queries = [
            f"SELECT {select_list} FROM ({query}) q WHERE {predicate}"
            for predicate in predicates
        ]

        def read_partition(batches):
            with closing(connect()) as connection:
                for query_index in (
                    index for batch in batches for index in batch.column(0).to_pylist()
                ):
                    cursor = connection.execute(queries[query_index])
                    while rows := cursor.fetchmany(10_000):
                        yield pa.record_batch(list(zip(*rows)), schema=batch_schema)

        query_indices_df = self.spark.range(len(queries), numPartitions=len(queries))
        return _cast_to(
            query_indices_df.mapInArrow(read_partition, storage_schema), schema
        )

    def append(self, df: DataFrame, table: str) -> None:
        connect = self._connector("rw")
        insert_sql = f"INSERT INTO {table} ({', '.join(df.columns)}) VALUES ({', '.join('?' * len(df.columns))})"

        def write_partition(batches):
            with closing(connect()) as connection, connection:
                for batch in batches:
                    connection.executemany(
                        insert_sql,
                        zip(*(column.to_pylist() for column in batch.columns)),
                    )
            yield from ()

        _cast_to(df, self._stored_as(df.schema)).mapInArrow(
            write_partition, "unused int"
        ).collect()

    def _connector(self, mode: str):
        """Return a connection factory. It captures only primitives, so executors need not import this package."""
        if mode != "rwc" and not self.path.exists():
            raise FileNotFoundError(f"there is no SQLite database at {self.path}")
        uri = f"{self.path.as_uri()}?mode={mode}"
        timeout = self.lock_wait_seconds
        return lambda: sqlite3.connect(
            uri, uri=True, timeout=timeout, isolation_level="IMMEDIATE"
        )

    @staticmethod
    def _stored_as(schema: StructType) -> StructType:
        """Map `schema` to the types used for SQLite storage: long, double and string."""

        def to_storage_type(data_type: DataType) -> DataType:
            if isinstance(data_type, (IntegralType, BooleanType)):
                return LongType()
            return (
                DoubleType() if isinstance(data_type, FractionalType) else StringType()
            )

        return StructType(
            [
                StructField(field.name, to_storage_type(field.dataType))
                for field in schema
            ]
        )


def open_database(spark: SparkSession, url: str) -> Database:
    """Return the connector for a `jdbc:...` or `sqlite:<path>` URL."""
    scheme, _, path = url.partition(":")
    if scheme == "jdbc":
        return JdbcDatabase(spark, url)
    if scheme == "sqlite":
        return SqliteDatabase(spark, path)
    raise ValueError(f"a database URL starts with 'jdbc:' or 'sqlite:', not {scheme!r}")


def default_database_url(spark: SparkSession, folder: str) -> str:
    """Return the configured database URL, falling back to a SQLite file in `folder` (local or mounted paths only)."""
    if url := spark.conf.get(DATABASE_SETTING, None):
        return url
    path = folder.removeprefix("file:")
    if re.match(r"[\w+.-]+:/", path):
        raise ValueError(
            f"SQLite cannot open a file in {folder}; name a database in {DATABASE_SETTING}"
        )
    return f"sqlite:{path}/warehouse.db"


def _qualify_column(name: str) -> str:
    return 'q."' + name.replace('"', '""') + '"'


def _cast_to(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(
        *[
            as_column(field.name).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )
