"""Keyed order stores that keep each order id once, even when batches replay.

:class:`ParquetOrderStore` keeps the table as files by order date and, next to it, the same rows
by ranges of order ids: the key index. A batch looks up its ids in the ranges it touches and reads
nothing else of the table.

Every batch writes its outputs (orders, keys, rejects, conflicts, totals) into folders of its own
and then one row into the batch log, which lists these folders. Readers see only listed folders,
so all outputs of a batch appear together or not at all, and a batch that is logged is never
processed again. Merging small files works the same way: one row lists the new folders and the
ones they replace.

:class:`JdbcOrderStore` keeps the rows in a database table whose primary key is ``order_id``: each
batch is staged into its own table and copied with one ``INSERT ... WHERE NOT EXISTS`` statement,
so the database's key index does the check and a repeated batch inserts nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderflux.schema import ORDER_ID_PATTERN, STORED, STORED_FIELDS
from orderflux.tables import read_or_empty

BATCH_COLUMNS = "writer string, batch bigint"
LOG_COLUMNS = "status string, added array<string>, removed array<string>"

#: Writers of rows that no batch brought: those stored before ingestion began, and merged files.
IMPORTED, MERGED = "imported", "merged"

#: A batch whose ids fall into more ranges than this looks them up in the whole index.
MOST_RANGES = 10_000

#: Rows per file of merged files; about 128 MB or more.
ROWS_PER_FILE = 4_000_000

SIDE_SCHEMAS = {
    "rejects": "topic string, partition int, offset bigint, timestamp timestamp, value_text string, violations array<string>",
    "conflicts": (
        "order_id string, topic string, partition int, offset bigint, timestamp timestamp, "
        "customer_id int, product_name string, product_category string, unit_price decimal(10,2), quantity int, "
        "total_price decimal(10,2), order_timestamp timestamp_ntz, fields array<string>"
    ),
    "quarantine": (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, error string"
    ),
    "batch_log": "records bigint, valid bigint, rejected bigint, new_orders bigint, conflicts bigint, status string",
    "latest": (
        "order_id string, customer_id int, product_name string, product_category string, unit_price decimal(10,2), "
        "quantity int, total_price decimal(10,2), order_timestamp timestamp_ntz, rank int"
    ),
    "preview": "preview_row int, json string",
    "category_deltas": "product_category string, orders bigint, revenue decimal(20,2)",
    "customer_hour_deltas": "customer_id int, hour timestamp_ntz, orders bigint, value decimal(20,2)",
    "repairs": "topic string, partition int, offset bigint, order_id string, repairs array<string>, added boolean",
    "corrections": "order_id string, repaired_columns array<string>",
    "new_ids": "original_id string, order_id string, customer_id int, order_timestamp timestamp_ntz",
}

# Bounded text types for stage tables, so the database can compare and index them.
STAGE_TEXT_TYPES = "order_id VARCHAR(50), product_name VARCHAR(255), product_category VARCHAR(100), order_timestamp TIMESTAMP"

ROWS_SCHEMA = STORED.simpleString()[len("struct<") : -1].replace(":", " ")

#: The two copies of the table: by order date, and by range of ids.
TABLE_SCHEMAS = {"orders": f"{ROWS_SCHEMA}, {BATCH_COLUMNS}, order_date date", "keys": f"{ROWS_SCHEMA}, id_range string"}


class ParquetOrderStore:
    """Keyed order table as Parquet files by order date, with a key index and a batch log. Assumes one writer at a time.

    ``base`` holds orders stored before ingestion began; they are copied in once, with the first batch.
    ``range_digits`` sets the size of an id range: that many digits at the end of an order id are ignored.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None, range_digits: int = 6):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.range_digits = range_digits
        self._log: dict[str, Row] = {}
        self._written: list[str] = []

    # The batch log

    def _load_log(self) -> dict[str, Row]:
        rows = read_or_empty(self.spark, f"{LOG_COLUMNS}, part string", f"{self.root}/batch_log").collect()
        self._log = {row["part"]: row for row in rows}
        return self._log

    def _listed(self, kind: str) -> list[str]:
        """Folders of one kind of output that the log lists, as read last."""
        removed = {folder for row in self._log.values() for folder in row["removed"] or ()}
        added = [folder for row in self._log.values() for folder in row["added"] or ()]
        return [folder for folder in added if folder.startswith(f"{kind}/") and folder not in removed]

    def begin(self, writer: str, batch: int) -> bool:
        """Prepare for a batch's outputs; false if the batch is logged already, so there is nothing to do."""
        self._load_log()
        if self.base is not None and _part(IMPORTED, 0) not in self._log:
            self._written = []
            self.write_rows(self.base, IMPORTED, 0)
            self.commit(IMPORTED, 0, IMPORTED)
        self._written = []
        return _part(writer, batch) not in self._log

    def commit(self, writer: str, batch: int, status: str, counts: dict[str, int] | None = None, removed: list[str] | None = None) -> None:
        """Log a batch with its counts, which makes all its outputs visible in one step."""
        names = ["records", "valid", "rejected", "new_orders", "conflicts"]
        listed = {"status": status, "added": [*self._written], "removed": removed or []}
        schema = f"{', '.join(n + ' bigint' for n in names)}, {LOG_COLUMNS}"
        row = self.spark.createDataFrame([(*[(counts or {}).get(n) for n in names], *listed.values())], schema)
        self.write_side("batch_log", row.coalesce(1), writer, batch)
        self._log[_part(writer, batch)] = Row(**listed)

    # Reading

    def _read(self, kind: str, schema: str, folders: list[str] | None = None) -> DataFrame:
        folders = self._listed(kind) if folders is None else folders
        if not folders:  # nothing has been written yet
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{kind}")
        return reader.parquet(*[f"{self.root}/{folder}" for folder in folders]).drop("part")

    def rows(self) -> DataFrame:
        """All rows of the table with the ``writer`` and ``batch`` that brought them and their ``order_date``."""
        self._load_log()
        return self._read("orders", f"{ROWS_SCHEMA}, {BATCH_COLUMNS}, order_date date")

    def appended(self) -> DataFrame:
        """Rows added by ingestion."""
        return self.rows().where(F.col("writer") != IMPORTED)

    def side(self, kind: str) -> DataFrame:
        """A side output with its ``writer`` and ``batch`` columns."""
        schema = f"{SIDE_SCHEMAS[kind]}, {BATCH_COLUMNS}"
        if kind == "batch_log":
            return read_or_empty(self.spark, schema, f"{self.root}/{kind}").where(~F.col("status").isin(IMPORTED, MERGED))
        self._load_log()
        return self._read(kind, schema)

    def read_dated(self) -> DataFrame:
        """The whole keyed table in stored columns, with ``order_date``, by which its files are kept."""
        rows = self.rows()
        if self.base is not None and not self._log:  # no batch has arrived yet
            rows = self.base.withColumn("order_date", F.to_date("order_timestamp"))
        return rows.select(*STORED_FIELDS, "order_date")

    def read(self) -> DataFrame:
        """The whole keyed table in stored columns."""
        return self.read_dated().drop("order_date")

    def batch_rows(self, writer: str, batch: int) -> DataFrame:
        """Rows that one batch added."""
        return self.rows().where((F.col("writer") == writer) & (F.col("batch") == batch)).select(*STORED_FIELDS)

    def id_range(self) -> Column:
        """The range of an order id: its number without the last digits, so that neighbouring ids share one."""
        digits = F.substring("order_id", len("ORDER-") + 1, 50)
        usual = F.col("order_id").rlike(ORDER_ID_PATTERN) & (F.length(digits) <= self.range_digits + 8)
        return F.when(usual, F.concat(F.lit("n"), F.left(digits, F.length(digits) - self.range_digits))).otherwise("other")

    def existing(self, keys: DataFrame, writer: str, batch: int) -> DataFrame:
        """Stored rows whose order id is among ``keys``, from the id ranges that the keys fall into."""
        touched = keys.select(self.id_range().alias("r")).distinct().limit(MOST_RANGES + 1).collect()
        folders = self._listed("keys")
        if len(touched) <= MOST_RANGES:
            ranges = {row["r"] for row in touched}
            folders = [folder for folder in folders if folder.rsplit("=", 1)[1] in ranges]
        return self._read("keys", f"{ROWS_SCHEMA}, id_range string", folders).select(*STORED_FIELDS).join(keys, "order_id", "left_semi")

    # Writing

    def write_rows(self, rows: DataFrame, writer: str, batch: int) -> None:
        """Write one batch's new rows by order date and by id range, replacing what an earlier attempt of it wrote.

        The rebalance hint lets adaptive execution keep rows of one folder together (few files) while splitting a
        folder that holds most of the batch. Files are sorted by customer and carry Parquet bloom filters on
        ``customer_id``, so customer lookups skip row groups that cannot match.
        """
        rows = rows.select(*STORED_FIELDS, F.lit(writer).alias("writer"), F.lit(batch).cast("bigint").alias("batch"))
        dated = rows.withColumn("order_date", F.to_date("order_timestamp"))
        self._write_folders("orders", dated.hint("rebalance", "order_date"), _part(writer, batch))
        keys = rows.select(*STORED_FIELDS, self.id_range().alias("id_range"))
        self._write_folders("keys", keys.hint("rebalance", "id_range"), _part(writer, batch))

    def _write_folders(self, kind: str, rows: DataFrame, part: str) -> None:
        """Write rows into one folder per value of their last column and note these folders for the log."""
        by, path = rows.columns[-1], f"{kind}/part={part}"
        (
            rows.sortWithinPartitions(by, "customer_id" if kind == "orders" else "order_id")
            .write.mode("overwrite")
            .option("parquet.bloom.filter.enabled#customer_id", str(kind == "orders").lower())
            .option("parquet.bloom.filter.adaptive.enabled", "true")  # as large as the file needs, not 1 MB each
            .partitionBy(by).parquet(f"{self.root}/{path}")
        )
        written = self.spark.read.schema(f"{by} string").parquet(f"{self.root}/{path}").select(by).distinct().collect()
        self._written += [f"{path}/{by}={NO_VALUE if value is None else value}" for (value,) in written]

    def write_side(self, kind: str, rows: DataFrame, writer: str, batch: int) -> None:
        names = [c.split(" ")[0] for c in _columns(SIDE_SCHEMAS[kind])]
        if kind == "batch_log":
            names += ["added", "removed"]
        path = f"{kind}/part={_part(writer, batch)}"
        rows = rows.select(*names, F.lit(writer).alias("writer"), F.lit(batch).cast("bigint").alias("batch"))
        rows.write.mode("overwrite").parquet(f"{self.root}/{path}")
        self._written.append(path)

    def next_run(self, writer: str) -> int:
        """Prepare for the next batch of a writer whose batches are numbered by the log, and return its number."""
        self.begin(writer, 0)
        return sum(part.rpartition(".")[0] == writer for part in self._log)

    def add_missing(self, orders: DataFrame, writer: str) -> DataFrame:
        """Add each of ``orders`` whose id the table lacks, as a batch of its own; returns the added rows. Ids occur once in ``orders``."""
        run = self.next_run(writer)
        orders = orders.select(*STORED_FIELDS).persist()
        try:
            held = self.existing(orders.select("order_id"), writer, run).select("order_id")
            self.write_rows(orders.join(held, "order_id", "left_anti"), writer, run)
            self.commit(writer, run, "stored")
        finally:
            orders.unpersist()
        return self.batch_rows(writer, run)

    def replace_rows(self, rows: DataFrame, writer: str, **sides: DataFrame) -> int:
        """Put ``rows`` in the place of those with the same ids, and write side outputs, in one step; returns the batch's number.

        Only the order dates and id ranges that hold a replaced row are written again. ``rows`` may be read from this table:
        replaced files stay where they are and are no longer listed.
        """
        run = self.next_run(writer)
        removed: list[str] = []
        origin = {"writer": F.lit(writer), "batch": F.lit(run).cast("bigint")}
        new = {"orders": rows.withColumns({**origin, "order_date": F.to_date("order_timestamp")}), "keys": rows.withColumn("id_range", self.id_range())}
        for kind, schema in TABLE_SCHEMAS.items():
            table = self._read(kind, schema)
            by = table.columns[-1]
            touched = table.join(rows.select("order_id"), "order_id", "left_semi").select(F.col(by).cast("string")).distinct().collect()
            names = {f"{by}={NO_VALUE if value is None else value}" for (value,) in touched}
            old = [folder for folder in self._listed(kind) if folder.rsplit("/", 1)[1] in names]
            kept = self._read(kind, schema, old).join(rows.select("order_id"), "order_id", "left_anti")
            self._write_folders(kind, kept.select(*table.columns).unionByName(new[kind].select(*table.columns)).hint("rebalance", by), _part(writer, run))
            removed += old
        for kind, side in sides.items():
            self.write_side(kind, side, writer, run)
        self.commit(writer, run, "replaced", removed=removed)
        return run

    # Merging

    def merge_files(self, rows_per_file: int = ROWS_PER_FILE) -> int:
        """Merge the files of each order date, and of each id range, that has several; returns how many folders were merged.

        No row changes. Dates that are in one piece already are not touched, so merging again does nothing. An
        interrupted merge leaves folders that no one reads. Replaced folders are no longer read either and may be
        deleted once no reader is using them.
        """
        self._load_log()
        run = sum(row["status"] == MERGED for row in self._log.values())
        self._written, removed = [], []
        for kind, schema in TABLE_SCHEMAS.items():
            folders: dict[str, list[str]] = {}
            for folder in self._listed(kind):
                folders.setdefault(folder.rsplit("/", 1)[1], []).append(folder)
            split = self._split_folders(kind, schema, rows_per_file)
            old = [folder for value, same in folders.items() if len(same) > 1 or value in split for folder in same]
            if old:
                rows = self._read(kind, schema, old)
                by = rows.columns[-1]
                sizes = rows.groupBy(F.col(by).alias("_by")).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
                spread = rows.join(sizes, F.col(by).eqNullSafe(F.col("_by"))).withColumn("_file", F.pmod(F.xxhash64("order_id"), "_files"))
                self._write_folders(kind, spread.repartition(by, "_file").select(*rows.columns), _part(MERGED, run))
                removed += old
        if removed:
            self.commit(MERGED, run, MERGED, removed=removed)
        return len(removed)

    def _split_folders(self, kind: str, schema: str, rows_per_file: int) -> set[str]:
        """Names of folders that hold more files than their rows need."""
        rows = self._read(kind, schema)
        by = rows.columns[-1]
        files = rows.groupBy(F.col(by).cast("string").alias("value"), F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("n"))
        many = files.groupBy("value").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("n")).where(F.col("files") > F.ceil(F.col("n") / rows_per_file))
        return {f"{by}={NO_VALUE if row['value'] is None else row['value']}" for row in many.collect()}


#: Name that Spark gives the folder of rows without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _part(writer: str, batch: int) -> str:
    """Name of the folders that one batch writes."""
    return f"{writer}.{batch}"


def _columns(ddl: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur.strip())
            cur = ""
        else:
            cur += ch
    if cur.strip():
        out.append(cur.strip())
    return out


class JdbcOrderStore(ParquetOrderStore):
    """Keyed order table in a database; side outputs stay in Parquet under ``root``.

    The table must exist with ``order_id`` as its primary key. Uniqueness is
    also enforced here, so it never depends on the database alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        url: str,
        table: str,
        properties: dict[str, str] | None = None,
        quote: str = '"',
    ):
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.quote = quote
        super().__init__(spark, root, base=None)

    def _q(self, name: str) -> str:
        return f"{self.quote}{name}{self.quote}"

    def _reader(self):
        return self.spark.read.format("jdbc").option("url", self.url).options(**self.properties)

    def read(self) -> DataFrame:
        return self._reader().option("dbtable", self.table).load().select(*STORED_FIELDS)

    def read_dated(self) -> DataFrame:
        return self.read().withColumn("order_date", F.to_date("order_timestamp"))

    def _stage(self, writer: str, batch: int, kind: str) -> str:
        return f"{self.table}_{kind}_{writer}_{batch}".upper()

    def _execute(self, *statements: str) -> None:
        """Run statements from the driver as one transaction."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        if "driver" in self.properties:
            loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
            driver = jvm.java.lang.Class.forName(self.properties["driver"], True, loader).newInstance()
            connection = driver.connect(self.url, properties)
        else:
            connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _write_stage(self, rows: DataFrame, stage: str, types: str) -> None:
        writer = rows.write.format("jdbc").option("url", self.url).options(**self.properties)
        writer.option("dbtable", stage).option("createTableColumnTypes", types).mode("overwrite").save()

    def _has(self, stage: str) -> bool:
        try:
            self._reader().option("query", f"SELECT COUNT(*) AS n FROM {stage} WHERE 1 = 0").load().collect()
            return True
        except Exception as error:
            if "SQL" not in f"{type(error).__name__} {error}":
                raise
            return False

    def existing(self, keys: DataFrame, writer: str, batch: int) -> DataFrame:
        """Stored rows for the batch's keys, joined inside the database through a key stage table.

        Rows that an interrupted attempt of the same batch inserted don't count, so a replay reports what the first
        attempt would have reported.
        """
        stage, own = self._stage(writer, batch, "keys"), self._stage(writer, batch, "rows")
        self._write_stage(keys.select("order_id"), stage, "order_id VARCHAR(50)")
        cols, key = ", ".join("t." + self._q(c) for c in STORED_FIELDS), self._q("order_id")
        query = f"SELECT {cols} FROM {self.table} t JOIN {stage} s ON t.{key} = s.{key}"
        if self._has(own):
            query += f" WHERE NOT EXISTS (SELECT 1 FROM {own} o WHERE o.{key} = t.{key})"
        return self._reader().option("query", query).load().select(*STORED_FIELDS)

    def write_rows(self, rows: DataFrame, writer: str, batch: int) -> None:
        """Stage the batch's rows, then insert those whose key the table lacks, in one statement."""
        stage, key = self._stage(writer, batch, "rows"), self._q("order_id")
        self._write_stage(rows.select(*STORED_FIELDS), stage, STAGE_TEXT_TYPES)
        cols = ", ".join(self._q(c) for c in STORED_FIELDS)
        self._execute(
            f"INSERT INTO {self.table} ({cols}) SELECT {cols} FROM {stage} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {self.table} t WHERE t.{key} = s.{key})"
        )

    def commit(self, writer: str, batch: int, status: str, *more, **options) -> None:
        """Log the batch, then drop the tables it was staged in."""
        super().commit(writer, batch, status, *more, **options)
        stages = [self._stage(writer, batch, kind) for kind in ("keys", "rows")]
        self._execute(*[f"DROP TABLE {stage}" for stage in stages if self._has(stage)])

    def merge_files(self, rows_per_file: int = ROWS_PER_FILE) -> int:
        raise NotImplementedError("the database looks after its own files")
