"""JDBC access to the reporting database, a relational copy of the warehouse."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, nullcontext

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.text import nan_to_null
from cardflow.operators.validation import violated_rules
from cardflow.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_ID, WarehouseColumn
from cardflow.sources import storage

logger = logging.getLogger(__name__)

JDBC_URL_KEY = "spark.cardflow.jdbcUrl"

_COLUMNS = (WAREHOUSE_ID, *WAREHOUSE_COLUMNS)
_PRIMARY_KEY = WAREHOUSE_ID.reporting_name
_MAX_LOAD_ATTEMPTS = 3
_JDBC_BATCH_SIZE = 10_000
_DERBY_SHUTDOWN_SQLSTATE = "08006"

# Length limits are in code points, but these databases count UTF-16 code units (up to two per
# code point). Column widths are doubled, and a CHECK with this expression enforces the limit.
_CHAR_LENGTH_SQL = {
    "derby": "CODE_POINTS({})",
    "sqlserver": "LEN(({} + '.') COLLATE Latin1_General_100_CS_AS_SC) - 1",
}
_DERBY_FUNCTION = """
    CREATE FUNCTION CODE_POINTS(TEXT VARCHAR(32672)) RETURNS INT
    LANGUAGE JAVA PARAMETER STYLE JAVA DETERMINISTIC NO SQL RETURNS NULL ON NULL INPUT
    EXTERNAL NAME 'com.ibm.icu.text.UTF16.countCodePoint'
"""


class ReportingDatabase:
    """A JDBC client for the ``TRANSACTIONS`` table.

    ``properties`` holds connection settings such as ``user`` and ``password``. ``connections``
    limits how many tasks access the database concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        table: str = "TRANSACTIONS",
        connections: int = 4,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.table = table
        self.connections = connections
        self._dialect = url.split(":")[1]

    def create_table(self) -> None:
        """Create the table with its primary key and constraints if it does not exist."""
        with closing(_connect(self.spark, self.url, self.properties)) as connection:
            metadata = connection.getMetaData()
            name_variants = {self.table, self.table.upper(), self.table.lower()}
            if any(
                metadata.getTables(None, None, name, None).next()
                for name in name_variants
            ):
                return
            function_exists = metadata.getFunctions(None, None, "CODE_POINTS").next()
            if self._dialect == "derby" and not function_exists:
                connection.createStatement().executeUpdate(_DERBY_FUNCTION)
            connection.createStatement().executeUpdate(self.table_definition())

    def table_definition(self) -> str:
        column_defs = [
            f'"{column.reporting_name}" {self._sql_type(column)}'
            + (" NOT NULL" if column.required else "")
            + self._length_check(column)
            for column in _COLUMNS
        ]
        pk_constraint = f'PRIMARY KEY ("{_PRIMARY_KEY}")'
        return f"CREATE TABLE {self.table} ({', '.join(column_defs)}, {pk_constraint})"

    @storage.short_lived_scratch()
    def load(self, transactions: DataFrame) -> None:
        """Append transactions that pass warehouse validation and whose IDs are not yet loaded.

        Only the input's ID range is read back, so a nightly load never scans earlier loads. If a
        task is lost just after committing, Spark's retry causes a primary key violation. The load
        then recomputes the missing rows and retries; persistent errors are raised.
        """
        self.create_table()
        min_id, max_id = transactions.select(
            F.min("transaction_id"), F.max("transaction_id")
        ).first()
        if min_id is None:
            return
        valid_df = transactions.select(*(c.name for c in _COLUMNS)).filter(
            violated_rules() == ""
        )
        # The target databases do not support NaN.
        valid_df = valid_df.withColumn("zip", nan_to_null(F.col("zip")))
        for attempts_left in reversed(range(_MAX_LOAD_ATTEMPTS)):
            existing_df = self._between(min_id, max_id)
            new_df = storage.materialize(
                valid_df.join(existing_df, "transaction_id", "left_anti")
            )
            try:
                self._insert(new_df)
                return
            except Py4JJavaError:
                if not attempts_left:
                    raise
                logger.warning("inserting into %s failed; starting over", self.table)

    def read(self) -> DataFrame:
        """Read the table in parallel by ID range and return it with warehouse column names."""
        return self._between(
            *(self._figure(f'{agg}("{_PRIMARY_KEY}")') for agg in ("MIN", "MAX"))
        )

    def row_count(self) -> int:
        return self._figure(
            "COUNT_BIG(*)" if self._dialect == "sqlserver" else "COUNT(*)"
        )

    def _between(self, min_id: int, max_id: int) -> DataFrame:
        """Read an inclusive ID range, pushing the primary key filter down to the database."""
        df = self.spark.read.option("fetchsize", _JDBC_BATCH_SIZE).jdbc(
            self.url,
            self.table,
            _PRIMARY_KEY,
            min_id,
            max_id,
            self.connections,
            properties=self.properties,
        )
        name_map = {column.reporting_name: column.name for column in _COLUMNS}
        return df.filter(
            F.col(_PRIMARY_KEY).between(min_id, max_id)
        ).withColumnsRenamed(name_map)

    def _insert(self, transactions: DataFrame) -> None:
        df = transactions.withColumnsRenamed(
            {c.name: c.reporting_name for c in _COLUMNS}
        )
        # Spark binds null strings as CLOB, which Derby rejects for VARCHAR. Omitting the only
        # nullable string column from the INSERT stores NULL on every database.
        for subset in df.filter("Errors IS NOT NULL"), df.filter("Errors IS NULL").drop(
            "Errors"
        ):
            if not subset.isEmpty():
                sorted_df = subset.repartitionByRange(
                    self.connections, _PRIMARY_KEY
                ).sortWithinPartitions(_PRIMARY_KEY)
                writer = sorted_df.write.option("batchsize", _JDBC_BATCH_SIZE)
                writer.jdbc(self.url, self.table, "append", self.properties)

    def _figure(self, agg_expr: str) -> int:
        """Evaluate an integer aggregate over the table in the database, returning 0 for NULL."""
        with closing(_connect(self.spark, self.url, self.properties)) as connection:
            query = f"SELECT {agg_expr} FROM {self.table}"
            result = connection.createStatement().executeQuery(query)
            result.next()
            return result.getLong(1)

    def _sql_type(self, column: WarehouseColumn) -> str:
        if column.type != "string":
            return (
                "DOUBLE PRECISION" if column.type == "double" else column.type.upper()
            )
        if column.name == "txn_time":
            return "CHAR(8)"
        size = column.max_length * (2 if self._dialect in _CHAR_LENGTH_SQL else 1)
        return f"{'NVARCHAR' if self._dialect == 'sqlserver' else 'VARCHAR'}({size})"

    def _length_check(self, column: WarehouseColumn) -> str:
        if not column.max_length or self._dialect not in _CHAR_LENGTH_SQL:
            return ""
        length_expr = _CHAR_LENGTH_SQL[self._dialect].format(
            f'"{column.reporting_name}"'
        )
        return f" CHECK ({length_expr} <= {column.max_length})"


@contextmanager
def rehearsal_database(spark: SparkSession) -> Iterator[ReportingDatabase]:
    """Yield the database set in ``spark.cardflow.jdbcUrl``, falling back to an embedded one."""
    configured_url = spark.conf.get(JDBC_URL_KEY, None)
    with (
        nullcontext(configured_url) if configured_url else embedded_database(spark)
    ) as url:
        yield ReportingDatabase(spark, url)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Create a Derby database in the Spark JVM and yield its JDBC URL. No server is started."""
    if not storage.is_local(spark):
        raise ValueError(
            "executors cannot share an embedded database; give a JDBC address"
        )
    db_dir = storage.scratch_folder(spark, "database").removeprefix("file:")
    spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}/derby.log")
    url = f"jdbc:derby:{db_dir}/reporting"
    _connect(spark, url, {"create": "true"}).close()
    try:
        yield url
    finally:
        try:
            _connect(spark, url, {"shutdown": "true"})
        except Py4JJavaError as error:
            # Derby raises an exception even on a clean shutdown.
            if error.java_exception.getSQLState() != _DERBY_SHUTDOWN_SQLSTATE:
                raise


def _connect(spark: SparkSession, url: str, properties: Mapping[str, str]):
    java_properties = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    return spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)
