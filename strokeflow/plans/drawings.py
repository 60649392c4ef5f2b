"""Jobs over posted stroke messages and decoded drawings.

``drawing_messages(message_key, client_id, received_at, payload)`` holds the
raw HTTP posts (a retry repeats the whole row). ``drawings(drawing_id,
client_id, received_at, parts)`` holds decoded strokes as delivered; a drawing
can be delivered more than once, and the version with the latest
``received_at`` is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strokeflow.functions.messages import decoded_parts, parsed, rejection, stable_id, time_ordered
from strokeflow.session import materialized
from strokeflow.sources.keyed_table import next_version, read_keyed, upsert
from strokeflow.sources.tables import read_table

DRAWING_COLUMNS = ["drawing_id", "client_id", "received_at", "parts"]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- Drawings --------------------------------------------------------------------


def newest_versions(drawings: DataFrame) -> DataFrame:
    """One row per drawing_id: the version with the greatest received_at.

    Versions tied on both columns are identical rows, so any of them will do.
    """
    w = Window.partitionBy("drawing_id").orderBy(F.col("received_at").desc())
    return drawings.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def with_drawing_facts(drawings: DataFrame) -> DataFrame:
    """Adds n_parts (0 for empty or null parts) and start_time (earliest part ms,
    else received_at)."""
    earliest = F.array_min(F.transform("parts", lambda p: p["ms"]))
    return drawings.withColumns(
        {
            "n_parts": F.when(F.col("parts").isNull(), F.lit(0)).otherwise(F.size("parts")).cast("int"),
            "start_time": F.coalesce(F.timestamp_millis(earliest), F.col("received_at")),
        }
    )


def merged_drawings_of(drawings: DataFrame) -> DataFrame:
    """The curated drawing table: newest version per id with its facts."""
    return with_drawing_facts(newest_versions(drawings.select(*DRAWING_COLUMNS)))


def merge_drawings_to(drawings: DataFrame, table_path: str) -> None:
    """Upserts drawing versions into the curated table at ``table_path``, see :func:`curated_drawings`.

    Only versions newer than what the table holds are written, so an older version never
    replaces a newer one and a rerun on the same input adds nothing.
    """
    spark = drawings.sparkSession
    updates = merged_drawings_of(drawings)
    current = read_keyed(spark, table_path, ["drawing_id"], ["received_at"])
    if current is not None:
        known = current.select(F.col("drawing_id").alias("_id"), F.col("received_at").alias("_at"))
        updates = updates.join(known, (F.col("drawing_id") == F.col("_id")) & (F.col("_at") >= F.col("received_at")), "left_anti")
    updates = materialized(updates, "newer-drawings")
    if not updates.isEmpty():
        upsert(updates, table_path, next_version(spark, table_path), ["drawing_id"], ["received_at"])


def curated_drawings(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest version of each drawing that was merged into the table."""
    return read_keyed(spark, table_path, ["drawing_id"], ["received_at"])


def flattened_drawings_of(drawings: DataFrame) -> DataFrame:
    """One row per part of each newest drawing, in time order (null ms last)."""
    newest = newest_versions(drawings.select(*DRAWING_COLUMNS))
    return newest.select("drawing_id", F.posexplode(time_ordered(F.col("parts"))).alias("seq", "p")).select(
        "drawing_id", F.col("seq").cast("int").alias("seq"), "p.ms", "p.x", "p.y"
    )


def point_log_lines_of(drawings: DataFrame) -> DataFrame:
    """The point-log lines of each newest drawing: complete parts in time order.

    Rows come out of one generator per drawing, so a drawing's lines are
    contiguous and in line order within its task.
    """
    newest = newest_versions(drawings.select(*DRAWING_COLUMNS))
    complete = F.filter("parts", lambda p: p["ms"].isNotNull() & p["x"].isNotNull() & p["y"].isNotNull())
    lines = newest.select("drawing_id", F.posexplode(time_ordered(complete)).alias("line_no", "p"))
    return lines.select(
        "drawing_id",
        F.col("line_no").cast("int").alias("line_no"),
        F.concat_ws(",", "drawing_id", F.col("p.ms").cast("string"), F.col("p.x").cast("string"), F.col("p.y").cast("string")).alias("line"),
    )


def append_point_log(lines: DataFrame, log_folder: str) -> None:
    """Appends lines to the point-log folder (created if absent) as UTF-8 text.

    Lines must already be grouped per drawing and in line order within each
    partition, as :func:`point_log_lines_of` produces them.
    """
    lines.select(F.col("line").alias("value")).write.mode("append").text(log_folder)


# --- Messages --------------------------------------------------------------------


def _checked_messages(messages: DataFrame) -> DataFrame:
    # valid JSON may repeat a key; the setting is read when the payloads are parsed
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    distinct = messages.dropDuplicates(["message_key"])
    with_v = distinct.withColumn("_v", parsed("payload"))
    return with_v.withColumn("reason", rejection("payload", F.col("_v")))


def rejected_messages_of(messages: DataFrame) -> DataFrame:
    """Every message that cannot be decoded, with the first rule it breaks."""
    return (
        _checked_messages(messages)
        .where(F.col("reason").isNotNull())
        .select("message_key", "client_id", "received_at", "payload", "reason")
    )


def decoded_messages_of(messages: DataFrame) -> DataFrame:
    """Each distinct message once, decoded: ``message_key, client_id,
    received_at, reason`` plus ``parts`` in time order for accepted messages
    and the raw ``payload`` only for rejected ones, so the table stays small
    when it is stored."""
    checked = _checked_messages(messages)
    accepted = F.col("reason").isNull()
    return checked.select(
        "message_key",
        "client_id",
        "received_at",
        "reason",
        F.when(~accepted, F.col("payload")).alias("payload"),
        F.when(accepted, time_ordered(decoded_parts(F.col("_v")))).alias("parts"),
    )


def _points_of_decoded(decoded: DataFrame) -> DataFrame:
    exploded = decoded.where(F.col("reason").isNull()).select(
        "message_key",
        stable_id("message_key").alias("drawing_id"),
        F.posexplode("parts").alias("seq", "p"),
    )
    return exploded.select("message_key", "drawing_id", F.col("seq").cast("int").alias("seq"), "p.ms", "p.x", "p.y")


def _rejected_of_decoded(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select(
        "message_key", "client_id", "received_at", "payload", "reason"
    )


def ingested_points_of(messages: DataFrame) -> DataFrame:
    """Points of every accepted message, with a stable drawing id per message key.

    Parts are ordered by ms, equal ms keeping payload order; ``seq`` is the
    0-based position. An empty parts array gives no rows.
    """
    return _points_of_decoded(decoded_messages_of(messages))


def point_lines_of(points: DataFrame) -> DataFrame:
    """Point rows as ``drawing_id,ms,x,y`` log lines, kept in seq order per drawing."""
    return points.select(
        "drawing_id",
        "seq",
        F.concat_ws(",", "drawing_id", F.col("ms").cast("string"), F.col("x").cast("string"), F.col("y").cast("string")).alias("line"),
    )


def ingest_messages_to(
    messages: DataFrame,
    log_folder: str,
    manifest_path: str,
    quarantine_path: str,
    run_id: str,
    points_path: str | None = None,
) -> None:
    """Decodes messages and appends new drawings to the point log.

    Message keys already in the manifest are skipped, so re-ingesting stored
    messages adds nothing. Each run writes under its own ``run_id`` folder with
    overwrite, so retrying a failed run with the same id replaces its partial
    output instead of duplicating it. Rejected messages go to the quarantine;
    with ``points_path`` the decoded point rows are also kept as Parquet.
    """
    spark = messages.sparkSession
    try:
        # the schema keeps run ids as text: "01" is not 1
        seen = spark.read.schema("message_key string, drawing_id string, run_id string").parquet(manifest_path)
        seen = seen.where(F.col("run_id") != run_id).select("message_key")
        messages = messages.join(seen, "message_key", "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    # Payloads are parsed once; the points, the manifest and the quarantine
    # all read the stored decoded rows.
    decoded = materialized(decoded_messages_of(messages), "ingest-decoded")
    points = _points_of_decoded(decoded)
    bad = _rejected_of_decoded(decoded)
    lines = point_lines_of(points).repartition("drawing_id").sortWithinPartitions("drawing_id", "seq")
    lines.select(F.col("line").alias("value")).write.mode("overwrite").text(f"{log_folder}/run-{run_id}")
    keys = points.select("message_key", "drawing_id").distinct().unionByName(
        bad.select("message_key", F.lit(None).cast("string").alias("drawing_id"))
    )
    keys.write.mode("overwrite").parquet(f"{manifest_path}/run_id={run_id}")
    bad.write.mode("overwrite").parquet(f"{quarantine_path}/run_id={run_id}")
    if points_path:
        points.write.mode("overwrite").parquet(f"{points_path}/run_id={run_id}")


def duplicate_payloads_of(messages: DataFrame) -> DataFrame:
    """Message keys whose payload text equals that of another key.

    One row per key in each such group: ``payload_hash`` (SHA-256 of the
    payload), the key, its client, first arrival, ``n_rows`` (above 1 when the
    collector saw retries of the key), ``n_keys`` (keys posting the same
    payload, so above 1 when a stroke was posted twice), ``n_messages`` (rows
    with the payload, retries included), and ``first_key`` and
    ``first_client_id``, the key that arrived first (ties by key) and its
    client. Payloads are hashed before the shuffle, so only 64-character
    digests move, however large the payloads; a payload shared by very many
    keys stays one row on the aggregate side of the join. Both sides of the
    join use every column of the per-key digests, so Spark shuffles them once
    and reuses that exchange, and payloads are read once.
    """
    keyed = (
        messages.where(F.col("payload").isNotNull())
        .groupBy("message_key", F.sha2("payload", 256).alias("payload_hash"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("client_id").alias("client_id"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    first = F.struct("first_received_at", "message_key")
    shared = (
        keyed.groupBy("payload_hash")
        .agg(
            F.count(F.lit(1)).alias("n_keys"),
            F.sum("n_rows").alias("n_messages"),
            F.min_by("message_key", first).alias("first_key"),
            F.min_by("client_id", first).alias("first_client_id"),
        )
        .where(F.col("n_keys") > 1)
    )
    return keyed.join(shared, "payload_hash").select(
        "payload_hash",
        "message_key",
        "client_id",
        "first_received_at",
        "n_rows",
        "n_keys",
        "n_messages",
        "first_key",
        "first_client_id",
    )


# --- Named jobs over a folder of tables ------------------------------------------


def merge_drawings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged_drawings_of(_table(spark, tables_dir, "drawings"))


def flatten_drawings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flattened_drawings_of(_table(spark, tables_dir, "drawings"))


def drawings_to_point_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return point_log_lines_of(_table(spark, tables_dir, "drawings"))


def ingest_drawing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingested_points_of(_table(spark, tables_dir, "drawing_messages"))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_messages_of(_table(spark, tables_dir, "drawing_messages"))


def duplicate_messages_by_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_payloads_of(_table(spark, tables_dir, "drawing_messages"))


_NEWEST = """
  WITH n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY drawing_id ORDER BY received_at DESC) AS rn
                            FROM drawings) WHERE rn = 1)
"""

MERGE_DRAWINGS_SQL = _NEWEST + """
SELECT drawing_id, client_id, received_at, parts,
       CAST(coalesce(len(parts), 0) AS INTEGER) AS n_parts,
       coalesce(make_timestamp(list_min([p.ms FOR p IN parts]) * 1000)::TIMESTAMPTZ, received_at) AS start_time
FROM n
"""

FLATTEN_DRAWINGS_SQL = _NEWEST + """
, e AS (SELECT drawing_id, unnest(parts) AS p, generate_subscripts(parts, 1) AS i FROM n)
SELECT drawing_id,
       CAST(row_number() OVER (PARTITION BY drawing_id ORDER BY p.ms IS NULL, p.ms, i) - 1 AS INTEGER) AS seq,
       p.ms AS ms, p.x AS x, p.y AS y
FROM e
"""

DRAWINGS_TO_POINT_LOG_SQL = _NEWEST + """
, e AS (SELECT drawing_id, unnest(parts) AS p, generate_subscripts(parts, 1) AS i FROM n),
c AS (SELECT * FROM e WHERE p.ms IS NOT NULL AND p.x IS NOT NULL AND p.y IS NOT NULL)
SELECT drawing_id,
       CAST(row_number() OVER (PARTITION BY drawing_id ORDER BY p.ms, i) - 1 AS INTEGER) AS line_no,
       drawing_id || ',' || p.ms || ',' || p.x || ',' || p.y AS line
FROM c
"""
DUPLICATE_MESSAGES_BY_PAYLOAD_SQL = """
WITH k AS (SELECT message_key, sha256(payload) AS payload_hash, count(*) AS n_rows,
                  min(client_id) AS client_id, min(received_at) AS first_received_at
           FROM drawing_messages WHERE payload IS NOT NULL GROUP BY 1, 2),
g AS (SELECT payload_hash, count(*) AS n_keys, sum(n_rows) AS n_messages,
             first(message_key ORDER BY first_received_at, message_key) AS first_key,
             first(client_id ORDER BY first_received_at, message_key) AS first_client_id
      FROM k GROUP BY 1 HAVING count(*) > 1)
SELECT k.payload_hash, message_key, client_id, first_received_at, n_rows, n_keys, n_messages, first_key, first_client_id
FROM k JOIN g USING (payload_hash)
"""
