"""Parallel database reads and writes through Spark's JDBC data source.

PostgreSQL and Apache Derby are supported: both can replace tables inside a transaction.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from starsift.sources.scratch import materialize, is_local_mode

URL_SETTING = "spark.starsift.jdbc.url"

_WRITE_ATTEMPTS = 4
_JDBC_BATCH_SIZE = "10000"


@dataclass(frozen=True)
class Database:
    """JDBC database client. ``properties`` holds connection options such as user and password.

    ``connections`` limits the number of tasks that access the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """The database of ``spark.starsift.jdbc.url``. Its sibling settings become properties."""
        prefix = URL_SETTING.removesuffix("url")
        settings = spark.conf.getAll.items()
        properties = {
            key.removeprefix(prefix): v for key, v in settings if key.startswith(prefix)
        }
        if "url" not in properties:
            raise RuntimeError(
                f"set {URL_SETTING} to a database that every executor can reach"
            )
        return cls(spark, properties.pop("url"), properties)

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def text_type(self, max_length: int | None = None) -> str:
        """Return the SQL type for text of up to ``max_length`` characters (unbounded by default).

        Derby measures length in UTF-16 code units, and a character may need two.
        """
        if self.is_derby:
            return f"VARCHAR({2 * max_length})" if max_length else "CLOB"
        return f"VARCHAR({max_length})" if max_length else "TEXT"

    def has_table(self, table: str) -> bool:
        connection = self._connect()
        try:
            tables = connection.getMetaData().getTables(
                None, connection.getSchema(), table, None
            )
            return tables.next()
        finally:
            connection.close()

    def execute(self, statements: Iterable[str]) -> None:
        """Run the statements in a single transaction."""
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def query(self, sql: str) -> DataFrame:
        """Read a query result over a single connection. Intended for small results."""
        return self.spark.read.jdbc(
            self.url, f"({sql}) answer", properties=self._options()
        )

    def scan_table(self, table: str, key: str) -> DataFrame:
        """Read a full table in up to ``connections`` range partitions of its integer ``key``."""
        bounds_sql = (
            f'SELECT MIN("{key}") AS "low", MAX("{key}") AS "high" FROM "{table}"'
        )
        min_key, max_key = self.query(bounds_sql).first()
        return self.spark.read.jdbc(
            self.url,
            f'"{table}"',
            column=key,
            lowerBound=min_key or 0,
            upperBound=max_key or 0,
            numPartitions=min(self.connections, (max_key or 0) - (min_key or 0)) or 1,
            properties=self._options(),
        )

    def fill_table(self, df: DataFrame, table: str, key: str) -> int:
        """Load ``df`` into an empty table, storing each row exactly once. Return the row count.

        Spark commits each task separately, so a task retried after its commit (e.g. on executor
        loss) inserts duplicates. Rows with duplicate keys are deleted and reinserted.
        """
        expected_count, pending_df = df.count(), df
        options = self._options(numPartitions=str(self.connections))
        duplicate_keys_sql = (
            f'SELECT "{key}" FROM "{table}" GROUP BY "{key}" HAVING COUNT(*) > 1'
        )
        count_sql = f'SELECT SUM(CAST(1 AS BIGINT)) AS "stored" FROM "{table}"'
        for _ in range(_WRITE_ATTEMPTS):
            pending_df.write.jdbc(
                self.url, f'"{table}"', mode="append", properties=options
            )
            if (self.query(count_sql).first()[0] or 0) == expected_count:
                return expected_count
            self.execute(
                [f'DELETE FROM "{table}" WHERE "{key}" IN ({duplicate_keys_sql})']
            )
            loaded_keys_df = materialize(
                self.scan_table(table, key).select(key), "published-keys"
            )
            pending_df = df.join(loaded_keys_df, key, "left_anti")
        raise RuntimeError(
            f"{table} never held {expected_count} rows; is {key} unique?"
        )

    def _options(self, **overrides: str) -> dict[str, str]:
        defaults = {"batchsize": _JDBC_BATCH_SIZE, "fetchsize": _JDBC_BATCH_SIZE}
        return {**defaults, **self.properties, **overrides}

    def _connect(self):
        """Connect through Spark's connection factory, which also finds drivers from ``--jars``."""
        jvm = self.spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(self._options())
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", scala_options
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.createConnectionFactory(options).apply(-1)


@contextmanager
def embedded_database(spark: SparkSession, connections: int = 8) -> Iterator[Database]:
    """Yield an empty in-memory Derby database for test runs. Only works in local mode."""
    jvm_props = spark._jvm.System.getProperties()
    # Errors surface as exceptions, so stop Derby from creating a log in the working directory.
    jvm_props.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:starsift_{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true", connections=connections)
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


def session_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Provide the session's configured database, falling back to embedded Derby in local mode."""
    if spark.conf.get(URL_SETTING, None) or not is_local_mode(spark):
        return nullcontext(Database.from_session(spark))
    return embedded_database(spark)
