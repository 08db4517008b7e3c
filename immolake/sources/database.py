"""Parallel JDBC reads and writes for relational database tables."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from immolake.functions.columns import quoted
from immolake.operators.constraints import ConstraintError
from immolake.session import is_local

URL_SETTING = "spark.immolake.jdbc.url"
KEY_FALLBACK_MESSAGE = (
    "the database takes some different keys for equal, so the key is a plain index"
)

_MAX_LOAD_ATTEMPTS = 3

# Minimum VARCHAR length for string keys. Some databases do not allow unbounded text as a key.
_KEY_WIDTH = 255

log = logging.getLogger(__name__)


class Database:
    """JDBC client for ``url`` that opens at most ``connections`` concurrent connections.

    Replacing a table is atomic on databases with transactional DDL, such as PostgreSQL and Derby.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Create a client for ``spark.immolake.jdbc.url``; local mode defaults to embedded Derby."""
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url)
        if not is_local(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        return cls.embedded(spark, "immolake")

    @classmethod
    def embedded(cls, spark: SparkSession, name: str) -> "Database":
        """Use Spark's bundled Derby in memory. It opens no port and is private to this process."""
        # Derby would otherwise write a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{name};create=true")

    def read(
        self,
        table: str,
        split_by: str | None = None,
        reference_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read a full table, optionally range-partitioned on the integer column ``split_by``.

        Partition bounds are evenly spaced, or taken from the column's quantiles in ``reference_df``.
        """
        properties = {"fetchsize": "10000", **self.properties}
        if not split_by:
            return self.spark.read.jdbc(self.url, table, properties=properties)
        key = f'"{split_by}"'
        fractions = [i / self.connections for i in range(self.connections)]
        if reference_df is None:
            low, high = self._numbers(f"SELECT MIN({key}), MAX({key}) FROM {table}")
            bounds = [low + (high - low) * fraction for fraction in fractions]
        else:
            bounds = reference_df.approxQuantile(split_by, fractions, 0.01)
        bounds = sorted({int(bound) for bound in bounds[1:]} or {0})
        between = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        predicates = [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *between,
            f"{key} >= {bounds[-1]}",
        ]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def append(
        self, table: str, df: DataFrame, column_types: str | None = None
    ) -> None:
        """Append rows in batches, creating the table if it does not exist."""
        writer = df.write.options(batchsize=10_000, numPartitions=self.connections)
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, table, "append", self.properties)

    def replace(self, table: str, df: DataFrame, key: str) -> int:
        """Overwrite a table with ``df``, using ``key`` as its primary key; return the row count.

        A null or duplicate key raises ``ConstraintError`` before anything is written. Rows are
        loaded into a staging table that is swapped in once complete. A task lost just after its
        commit is retried and inserts duplicates, so the row count is verified before the swap.
        """
        quoted_key = quoted(key)
        agg_exprs = (
            "count(*)",
            f"count(DISTINCT {quoted_key})",
            f"max(octet_length(string({quoted_key})))",
        )
        rows, keys, width = df.selectExpr(*agg_exprs).first()
        if keys < rows:
            raise ConstraintError(
                f"{rows - keys} rows of {table} have a null or repeated {key}"
            )
        is_text = dict(df.dtypes)[key] == "string"
        column_types = (
            f"{quoted_key} VARCHAR({max(width or 0, _KEY_WIDTH)})" if is_text else None
        )
        for _ in range(_MAX_LOAD_ATTEMPTS):
            staging = f"{table}_{uuid.uuid4().hex[:12]}"
            try:
                self.append(staging, df, column_types)
                count_query = f'SELECT COUNT(*), COUNT(DISTINCT "{key}") FROM {staging}'
                staged_rows, staged_keys = self._numbers(count_query)
                if staged_rows == rows:
                    self._swap(staging, table, key, is_unique=staged_keys == rows)
                    return rows
                log.warning(
                    "%s got %d rows instead of %d; loading again",
                    table,
                    staged_rows,
                    rows,
                )
            finally:
                if self.has_table(staging):
                    self._execute(f"DROP TABLE {staging}")
        raise RuntimeError(f"could not load exactly {rows} rows into {table}")

    def has_table(self, table: str) -> bool:
        """Return whether ``table`` (an unquoted name) exists in the connection's default schema."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            result_set = metadata.getTables(None, connection.getSchema(), name, None)
            while result_set.next():
                if result_set.getString("TABLE_NAME") == name:
                    return True
        return False

    def has_primary_key(self, table: str) -> bool:
        """Return whether ``table`` (an unquoted name) has a primary key."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            return metadata.getPrimaryKeys(None, connection.getSchema(), name).next()

    def _swap(self, staging: str, table: str, key: str, is_unique: bool) -> None:
        # Some databases ignore trailing spaces when comparing strings. Keys that differ only in
        # trailing spaces must all be kept, so fall back to a non-unique index.
        if is_unique:
            statements = [
                f'ALTER TABLE {staging} ALTER COLUMN "{key}" SET NOT NULL',
                f'ALTER TABLE {staging} ADD PRIMARY KEY ("{key}")',
            ]
        else:
            log.warning("%s: %s", table, KEY_FALLBACK_MESSAGE)
            statements = [f'CREATE INDEX {staging}_key ON {staging} ("{key}")']
        if self.has_table(table):
            statements.append(f"DROP TABLE {table}")
        if self.url.startswith("jdbc:derby:"):
            statements.append(f"RENAME TABLE {staging} TO {table}")
        else:
            statements.append(f"ALTER TABLE {staging} RENAME TO {table}")
        self._execute(*statements)

    def _numbers(self, query: str) -> list[int]:
        """Run a single-row query and return its values as integers, reading null as 0."""
        with self._connection() as connection:
            row = connection.createStatement().executeQuery(query)
            row.next()
            return [
                row.getLong(i + 1) for i in range(row.getMetaData().getColumnCount())
            ]

    def _execute(self, *statements: str) -> None:
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Open a transaction through Spark's connection factory so that ``--jars`` is honoured."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": "-"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
