"""Relational database tables, read and written by executors over JDBC."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from civicmart.errors import ConfigurationError
from civicmart.runtime.scratch import checkpoint
from civicmart.runtime.session import is_local

SETTINGS_PREFIX = "spark.civicmart.jdbc"

_EMBEDDED_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
_KEY_SAMPLE_SIZE = 1_000


@dataclass(frozen=True)
class Database:
    """A JDBC database with a limit on the number of connections per read or write."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Build an instance from the ``spark.civicmart.jdbc.*`` config, or return None if no URL is set."""
        names = ("url", "user", "password", "driver", "connections")
        settings = {
            name: spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None) for name in names
        }
        url = settings.pop("url")
        connections = settings.pop("connections")
        if url is None:
            return None
        properties = {
            name: value for name, value in settings.items() if value is not None
        }
        return cls(url, properties, int(connections or cls.connections))

    def insert(self, table_name: str, df: DataFrame) -> None:
        """Append rows to a table, using one transaction per connection.

        The input is checkpointed first so that the connection limit doesn't cap upstream parallelism.
        """
        writer = checkpoint(df).write.options(
            numPartitions=self.connections, batchsize=10_000
        )
        writer.jdbc(self.url, table_name, "append", dict(self.properties))

    def read(
        self, spark: SparkSession, table_name: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read a full table, in parallel by ranges of the integer ``partition_column`` if given.

        IDs are clustered with wide gaps between them, so partition bounds come from sample quantiles.
        If the column is indexed, each connection scans only its own range.
        """

        def read_jdbc(source: str, **options: list[str]) -> DataFrame:
            return spark.read.jdbc(
                self.url, source, properties=dict(self.properties), **options
            )

        if partition_column is None or self.connections == 1:
            return read_jdbc(table_name)
        column = self.dialect(spark).quoteIdentifier(partition_column)
        (row_count,) = read_jdbc(
            f"(SELECT COUNT(*) AS n FROM {table_name}) counted"
        ).first()
        # Use a stride coprime to 2, 3 and 5 to avoid biasing the sample toward round-numbered IDs.
        stride = row_count // _KEY_SAMPLE_SIZE // 30 * 30 + 1
        sample_df = read_jdbc(
            f"(SELECT {column} FROM {table_name} WHERE MOD({column}, {stride}) = 0) sampled"
        )
        quantiles = [i / self.connections for i in range(1, self.connections)]
        bounds = sorted(
            set(
                sample_df.select(
                    F.percentile_approx(partition_column, quantiles)
                ).first()[0]
                or [0]
            )
        )
        inner_predicates = [
            f"{column} > {low} AND {column} <= {high}" for low, high in pairwise(bounds)
        ]
        predicates = [
            f"{column} <= {bounds[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} > {bounds[-1]}",
        ]
        return read_jdbc(table_name, predicates=predicates)

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Run the statements in one transaction."""
        with self._connection(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def has_table(self, spark: SparkSession, table_name: str) -> bool:
        """Check whether the table exists."""
        with self._connection(spark) as connection:
            return _get_jdbc_class(spark, "JdbcUtils").tableExists(
                connection, self._options(spark, table_name)
            )

    def column_definitions(self, spark: SparkSession, schema: StructType) -> list[str]:
        """Return each column's DDL definition (quoted name and type) in this database's dialect."""
        dialect = self.dialect(spark)
        jdbc_utils = _get_jdbc_class(spark, "JdbcUtils")

        def build_column_ddl(column: StructField) -> str:
            spark_type = spark._jsparkSession.parseDataType(column.dataType.json())
            database_type = jdbc_utils.getJdbcType(
                spark_type, dialect
            ).databaseTypeDefinition()
            return f"{dialect.quoteIdentifier(column.name)} {database_type}"

        return list(map(build_column_ddl, schema))

    def dialect(self, spark: SparkSession) -> JavaObject:
        """Return Spark's JDBC dialect for this database."""
        return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _options(self, spark: SparkSession, table_name: str) -> JavaObject:
        settings = {**self.properties, "url": self.url, "dbtable": table_name}
        return _get_jdbc_class(spark, "JdbcOptionsInWrite")(
            spark._jvm.PythonUtils.toScalaMap(settings)
        )

    def _connection(self, spark: SparkSession) -> closing:
        connection_factory = self.dialect(spark).createConnectionFactory(
            self._options(spark, "any_table")
        )
        return closing(connection_factory.apply(-1))


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the session's configured database, or a temporary in-memory one that is dropped on exit.

    The in-memory database uses Spark's bundled Derby. It is visible only to the process that
    created it, so it works only in local mode.
    """
    configured_db = Database.from_settings(spark)
    if configured_db is not None:
        yield configured_db
        return
    if not is_local(spark):
        raise ConfigurationError(
            f"Set {SETTINGS_PREFIX}.url: other processes can't see an embedded database."
        )
    java = spark._jvm.java
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:civicmart_{uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(url, {"driver": _EMBEDDED_DRIVER})
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


def _get_jdbc_class(spark: SparkSession, class_name: str) -> JavaObject:
    return getattr(
        spark._jvm, f"org.apache.spark.sql.execution.datasources.jdbc.{class_name}"
    )
