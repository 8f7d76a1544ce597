"""Exactly-once delivery of a batch to a relational database over JDBC.

Executors write the batch to staging tables in parallel. A single transaction then applies the staged
rows with set-based SQL and records the batch key, so the write is atomic across all tables and
previously committed batches are skipped. Values are never interpolated into SQL strings.
"""

import dataclasses
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from footfall.functions.times import instant_to_local, local_to_instant
from footfall.sinks.upserts import KEY_HASH, Change, Dialect
from footfall.storage import new_folder

SETTING_PREFIX = "spark.footfall.jdbc."
DELIVERY_TABLE = "t_delivered_batch"
STAGING_ATTEMPTS = 3
MAX_CONNECTIONS = 8


class Database:
    """A JDBC database client. ``properties`` are Spark JDBC options, such as user, password and batchsize."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = MAX_CONNECTIONS,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        # Pool of empty staging tables, keyed by target table and columns. None when reuse is disabled.
        self._spare_stages: dict[tuple[str, ...], str] | None = None
        # JDBC interprets timestamps in the JVM's default time zone. Spark only compensates for this
        # with some databases, so timestamp_ntz values are converted explicitly.
        self._zone = spark._jvm.java.time.ZoneId.systemDefault().toString()

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """The database that ``spark.footfall.jdbc.url`` names, with the other settings under that prefix."""
        names = ("url", "user", "password", "driver", "batchsize", "connections")
        settings = {
            name: value
            for name in names
            if (value := spark.conf.get(SETTING_PREFIX + name, None))
        }
        url = settings.pop("url", None)
        connections = int(settings.pop("connections", MAX_CONNECTIONS))
        return cls(spark, url, settings, connections) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database in the Spark process for experimenting in local mode."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SETTING_PREFIX}url: executors cannot reach an embedded database"
            )
        db_path = urlparse(new_folder(spark, "database")).path
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{db_path}.log"
        )
        return cls(spark, f"jdbc:derby:{db_path};create=true")

    def read(self, table: str) -> DataFrame:
        """Read a table or parenthesised subquery over a single connection, with predicate pushdown."""
        df = self.spark.read.jdbc(self.url, table, properties=self.properties).drop(
            KEY_HASH
        )
        timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
        return df.withColumns(
            {name: instant_to_local(self._zone, df[name]) for name in timestamp_cols}
        )

    def has_table(self, table: str) -> bool:
        with self._connect() as session:
            return session.has_table(table)

    def count_by_date(self, table: str, time_column: str) -> DataFrame:
        """Return ``row_count`` per ``day``, aggregating in the database to avoid transferring rows to Spark."""
        with self._connect() as session:
            date_expr = f"CAST({session.quote}{time_column}{session.quote} AS DATE)"
        query = f"(SELECT {date_expr} AS d, COUNT(*) AS n FROM {table} GROUP BY {date_expr}) counted"
        return self.read(query).toDF("day", "row_count")

    def deliver(self, changes: Sequence[Change], batch_key: str | None = None) -> bool:
        """Apply all ``changes`` atomically; skip them and return False if ``batch_key`` is already committed."""
        with self._connect() as session, ExitStack() as stack:
            if batch_key is not None and self._is_delivered(session, batch_key):
                return False
            statements = []
            for change in changes:
                change = self._fit_table(session, change)
                staging_table = stack.enter_context(self._staged(session, change))
                statements += change.statements(staging_table, session.dialect)
            with session.transaction():
                if batch_key is not None:
                    session.execute(
                        f"INSERT INTO {DELIVERY_TABLE} VALUES (?)", batch_key
                    )
                for statement in statements:
                    session.execute(statement)
            return True

    @contextmanager
    def reusing_stages(self) -> Iterator["Database"]:
        """Reuse staging tables across batches and drop them when the context exits."""
        self._spare_stages = {}
        try:
            yield self
        finally:
            staging_pool, self._spare_stages = self._spare_stages, None
            with self._connect() as session:
                for staging_table in staging_pool.values():
                    session.execute(f"DROP TABLE {staging_table}")

    def _is_delivered(self, session: "_Session", batch_key: str) -> bool:
        if not session.has_table(DELIVERY_TABLE):
            session.execute(
                f"CREATE TABLE {DELIVERY_TABLE} (batch_key VARCHAR(190) NOT NULL PRIMARY KEY)"
            )
        return session.count(f"{DELIVERY_TABLE} WHERE batch_key = ?", batch_key) > 0

    def _fit_table(self, session: "_Session", change: Change) -> Change:
        """Create the target table if missing; return ``change`` with ``hashed`` set if the table has a key hash."""
        if not session.has_table(change.table):
            self._create(session, change, change.table)
        return dataclasses.replace(
            change, hashed=session.has_table(change.table, with_column=KEY_HASH)
        )

    @contextmanager
    def _staged(self, session: "_Session", change: Change) -> Iterator[str]:
        """Yield a staging table containing exactly the change's rows, then drop or truncate it.

        A task lost after committing is retried and inserts its rows twice. Duplicate rows are valid
        input, so this can only be detected by row count. On a mismatch, the table is cleared and reloaded.
        """
        df = change.stored_rows()
        pool_key = (change.table, *df.columns)
        expected_count = df.count()
        # Inserts are the bottleneck, so repartition bulk loads to use all connections.
        df = df if change.keys else df.repartition(self.connections)
        if not (staging_table := (self._spare_stages or {}).pop(pool_key, None)):
            staging_table = f"t_stage_{uuid.uuid4().hex[:16]}"
            self._create(session, change, staging_table)
        try:
            for _ in range(STAGING_ATTEMPTS):
                self._insert(df, staging_table)
                if session.count(staging_table) == expected_count:
                    break
                session.execute(f"DELETE FROM {staging_table}")
            else:
                raise RuntimeError(
                    f"could not stage exactly {expected_count} rows for {change.table}"
                )
            yield staging_table
        finally:
            should_reuse = (
                self._spare_stages is not None and pool_key not in self._spare_stages
            )
            session.execute(
                f"{'TRUNCATE' if should_reuse else 'DROP'} TABLE {staging_table}"
            )
            if should_reuse:
                self._spare_stages[pool_key] = staging_table

    def _create(self, session: "_Session", change: Change, table: str) -> None:
        """Create an empty table, letting Spark's JDBC dialect choose the SQL types."""
        writer = self._writer(change.stored_rows().limit(0), table)
        if column_types := change.stored_types():
            writer.option(
                "createTableColumnTypes", ", ".join(map(" ".join, column_types.items()))
            )
        writer.save()
        if change.has_key_hash:
            index_type = "UNIQUE INDEX" if table == change.table else "INDEX"
            session.execute(
                f"CREATE {index_type} {table}_key ON {table} ({session.quote}{KEY_HASH}{session.quote})"
            )

    def _insert(self, df: DataFrame, table: str) -> None:
        timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
        df = df.withColumns(
            {name: local_to_instant(self._zone, df[name]) for name in timestamp_cols}
        )
        self._writer(df, table).option("numPartitions", self.connections).mode(
            "append"
        ).save()

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        return df.write.format("jdbc").options(
            url=self.url, dbtable=table, **self.properties
        )

    @contextmanager
    def _connect(self) -> Iterator["_Session"]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(self.properties)
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"]
            )
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield _Session(connection)


class _Session:
    """A JDBC connection wrapper for statements that do not transfer rows to or from Spark."""

    def __init__(self, connection):
        self._connection = connection
        metadata = connection.getMetaData()
        self.quote = metadata.getIdentifierQuoteString()
        # Spark maps strings to CLOB in Derby, and CLOB values cannot be compared.
        is_derby = "Derby" in metadata.getDatabaseProductName()
        self.dialect = (
            Dialect(self.quote, "CAST({} AS VARCHAR(32672))")
            if is_derby
            else Dialect(self.quote)
        )

    def has_table(self, table: str, with_column: str = "%") -> bool:
        metadata = self._connection.getMetaData()
        table_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
        result_set = metadata.getColumns(
            self._connection.getCatalog(),
            self._connection.getSchema(),
            table_name,
            with_column,
        )
        with closing(result_set):
            return result_set.next()

    def execute(self, sql: str, *parameters: str) -> None:
        with self._prepared(sql, parameters) as statement:
            statement.executeUpdate()

    def count(self, from_clause: str, *parameters: str) -> int:
        with self._prepared(
            f"SELECT COUNT(*) FROM {from_clause}", parameters
        ) as statement:
            result_set = statement.executeQuery()
            result_set.next()
            return result_set.getLong(1)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        self._connection.setAutoCommit(False)
        try:
            yield
            self._connection.commit()
        except BaseException:
            self._connection.rollback()
            raise
        finally:
            self._connection.setAutoCommit(True)

    @contextmanager
    def _prepared(self, sql: str, parameters: Sequence[str]) -> Iterator:
        with closing(self._connection.prepareStatement(sql)) as statement:
            for index, value in enumerate(parameters, start=1):
                statement.setString(index, value)
            yield statement
