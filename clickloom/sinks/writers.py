"""Writers that deliver click records to files, topics, tables and clients.

Each sink is split in two: a payload function (a DataFrame whose rows are
exactly what gets delivered, which is testable anywhere) and a delivery
function that hands the payload to Spark's writer for that system. Network
systems (Kafka brokers, a JDBC database, a search cluster, a key-value
store) are supplied by the caller through options.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.aggregates import latest_per_key
from clickloom.session import checkpoint_dir
from clickloom.sinks.merged import MergedTable, key_bucket


def output_folder(df: DataFrame, name: str) -> str:
    """A fresh folder for one job's output under the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(df.sparkSession), "outputs", f"{name}-{uuid.uuid4().hex}")


# ---------------------------------------------------------------- text files

def user_lines(page_views: DataFrame) -> DataFrame:
    """One ``user`` line per click with a non-null user (copies included)."""
    return page_views.where(F.col("user").isNotNull()).select("user")


def records_per_file(df: DataFrame, max_file_bytes: int = 1 << 30) -> int:
    """Lines per file that keep a file near ``max_file_bytes``, from the average UTF-8 line size."""
    col = df.columns[0]
    avg = df.agg(F.avg(F.octet_length(F.col(col)) + F.lit(1))).first()[0]
    return max(1, int(max_file_bytes // (avg or 1)))


def write_text(df: DataFrame, path: str, max_file_bytes: int = 1 << 30) -> None:
    """Write a one-column DataFrame as UTF-8 text files, one value per line.

    A task starts a new file once the open one holds about ``max_file_bytes``
    (Spark's file writer caps files by record count, so the count is derived
    from the average line size).
    """
    per_file = records_per_file(df, max_file_bytes)
    df.write.mode("overwrite").option("maxRecordsPerFile", str(per_file)).text(path)


def write_text_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    roll_interval: str = "5 minutes",
    max_records_per_file: int = 10_000_000,
    trigger: dict | None = None,
):
    """Streaming text sink: each trigger (by default every 5 minutes) opens new part
    files, so files roll by age and idleness; ``maxRecordsPerFile`` caps their size.
    The file sink's log makes the output exactly-once across restarts."""
    return (
        df.writeStream.format("text")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", str(max_records_per_file))
        .trigger(**(trigger or {"processingTime": roll_interval}))
        .start()
    )


# ---------------------------------------------------------------- message topics

def topic_payload(df: DataFrame, value_col: str, topic: str) -> DataFrame:
    """``topic, value`` rows to publish; rows with a null value are not published."""
    return df.where(F.col(value_col).isNotNull()).select(
        F.lit(topic).alias("topic"), F.col(value_col).cast("string").alias("value")
    )


def publish(payload: DataFrame, bootstrap_servers: str, **options: str) -> None:
    """Publish ``topic, value`` rows with Spark's Kafka sink (at-least-once delivery).

    Needs the Kafka connector on the classpath and reachable brokers.
    """
    writer = payload.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def read_topic(spark, bootstrap_servers: str, topic: str = "click", stream: bool = True, **options: str) -> DataFrame:
    """Records of ``topic`` with key and value as strings, starting at the latest offset when no progress is stored.

    A streaming query resumes from its own checkpoint; ``startingOffsets``
    only applies to its first run.
    """
    reader = (spark.readStream if stream else spark.read).format("kafka")
    reader = reader.option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic)
    reader = reader.option("startingOffsets", "latest" if stream else "earliest")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().withColumns({c: F.col(c).cast("string") for c in ("key", "value")})


# ---------------------------------------------------------------- JDBC

def jdbc_payload(page_views: DataFrame) -> DataFrame:
    """``user, url`` of every click, nulls kept: the rows inserted into the table."""
    return page_views.select("user", "url")


def insert_jdbc(
    payload: DataFrame,
    url: str,
    table: str,
    load: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    retries: int = 5,
) -> None:
    """Insert rows once, in JDBC batches of ``batch_size``; a failed write is retried up to ``retries`` times.

    Tasks write to a table of their own, ``<table>_<load>``, which each try
    replaces. One transaction then moves its rows to ``table`` and notes the
    name ``load`` in ``<table>_loads (load_name)``, which must exist. A load that
    is noted there is not inserted again.
    """
    props = {"batchsize": str(batch_size), "isolationLevel": "READ_COMMITTED", **(properties or {})}
    staged = f"{table}_{load}"
    jvm = payload.sparkSession._jvm
    login = jvm.java.util.Properties()
    for name, value in (properties or {}).items():
        login.setProperty(name, value)
    for attempt in range(retries + 1):
        connection = None
        try:
            connection = jvm.java.sql.DriverManager.getConnection(url, login)
            noted = connection.prepareStatement(f"SELECT load_name FROM {table}_loads WHERE load_name = ?")
            noted.setString(1, load)
            if noted.executeQuery().next():
                return
            payload.write.mode("overwrite").jdbc(url, staged, properties=props)
            connection.setAutoCommit(False)
            columns = ", ".join(payload.columns)
            connection.createStatement().executeUpdate(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staged}")
            note = connection.prepareStatement(f"INSERT INTO {table}_loads (load_name) VALUES (?)")
            note.setString(1, load)
            note.executeUpdate()
            connection.commit()
            connection.createStatement().executeUpdate(f"DROP TABLE {staged}")
            connection.commit()
            return
        except Exception:
            if attempt == retries:
                raise
        finally:
            if connection is not None:
                connection.close()


def insert_jdbc_stream(payload: DataFrame, url: str, table: str, checkpoint: str, properties: dict[str, str] | None = None):
    """Streaming insert: each micro-batch is a load of its own, so a batch that runs again adds nothing."""
    return payload.writeStream.foreachBatch(
        lambda batch, batch_id: insert_jdbc(batch, url, table, f"batch_{batch_id}", properties)
    ).option("checkpointLocation", checkpoint).start()


# ---------------------------------------------------------------- search documents

def click_documents(page_views: DataFrame, index: str = "clicks") -> DataFrame:
    """One ``index, doc`` row per click with a user: ``doc`` is ``{"<user>": "<url>"}``."""
    doc = F.to_json(F.create_map(F.col("user"), F.col("url")))
    return page_views.where(F.col("user").isNotNull()).select(F.lit(index).alias("index"), doc.alias("doc"))


def bulk_lines(documents: DataFrame) -> DataFrame:
    """Newline-delimited bulk-index lines: an action line, then the document."""
    action = F.to_json(F.struct(F.struct(F.col("index").alias("_index")).alias("index")))
    return documents.select(F.explode(F.array(action, F.col("doc"))).alias("value"))


def write_bulk(documents: DataFrame, path: str) -> None:
    """Write bulk-index files that a loader posts to the search cluster."""
    bulk_lines(documents).write.mode("overwrite").text(path)


# ---------------------------------------------------------------- key-value upserts

def latest_url_per_user(page_views: DataFrame) -> DataFrame:
    """The key-value store's final content: per user, the url of the largest ``seq``."""
    rows = page_views.where(F.col("user").isNotNull() & F.col("url").isNotNull())
    return latest_per_key(rows, "user", "seq", ["url"])


def _store(spark, path: str, schema: str | None, key: str) -> MergedTable:
    return MergedTable(spark, path, schema, key_bucket(key))


def upsert_stream(changes: DataFrame, store_path: str, checkpoint: str, key: str = "user", order_col: str = "seq"):
    """Streaming upsert into a store under ``store_path`` with one row per ``key``.

    Per key, the row with the greatest ``order_col`` wins, whatever the order
    of arrival. A batch that runs again changes nothing.
    """
    values = [c for c in changes.columns if c not in (key, order_col)]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in changes.dtypes)

    def write(batch: DataFrame, batch_id: int) -> None:
        store = _store(batch.sparkSession, store_path, schema, key)
        if not store.has_step(batch_id):
            store.stage(batch_id, latest_per_key(batch, key, order_col, values), lambda old, new: latest_per_key(
                old.unionByName(new), key, order_col, values)).commit()

    return changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()


def read_store(spark, store_path: str, key: str = "user") -> DataFrame:
    return _store(spark, store_path, None, key).read()
