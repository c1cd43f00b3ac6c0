"""Structured Streaming jobs over the message feeds and the landing folder.

Each job reads a stream, reuses the batch operators inside ``foreachBatch``, and
makes every micro-batch replay-safe: batch ``n`` writes only to its own folder
``batch=n`` with overwrite, so a micro-batch re-run after a failure replaces its
own output instead of adding rows. Progress (offsets or processed files) lives
in the query's checkpoint folder, so a stopped job resumes without repeats or
gaps. Jobs return the :class:`StreamingQuery`; the readers below turn their
output folders back into tables.

Sources: a feed is read either from Kafka (``kafka_feed``; the Kafka connector
must be on the classpath, which this library does not bundle) or from Parquet
files dropped into a folder (``parquet_feed``), both giving the same message
layout: ``msg_partition, msg_offset, msg_timestamp, msg_key, payload``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from domus import schemas as S
from domus.operators import clean as C
from domus.operators import messages as MS
from domus.operators.joins import join_small
from domus.operators.keys import assign_ids
from domus.sources.tables import path_exists, table_path
from domus.streaming import offsets as O

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_timestamp", T.TimestampNTZType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

# What a micro-batch needs to know of the messages stored or rejected before it.
SEEN_SCHEMA = "msg_partition int, msg_offset bigint, id_vivienda bigint, batch bigint"


def parquet_feed(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """A message feed from Parquet files landing in ``folder`` (declared message schema)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_feed(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """A message feed from table ``name`` of ``base``, stored as one Parquet file or as a folder of them."""
    path = table_path(base, name)
    # Spark streams a single file only through a pattern, which finds a folder's files as well
    return parquet_feed(spark, f"{path[:-1]}[{path[-1]}]", max_files=max_files, file_glob="*")


def kafka_feed(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """A message feed from a Kafka topic, in the same layout as :func:`parquet_feed`.

    Needs the Spark Kafka connector; not exercised by this library's tests.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("msg_timestamp"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def _stored_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Keys and ids written by earlier batches; the declared schema also reads a folder whose first write broke off."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], SEEN_SCHEMA)
    return spark.read.schema(SEEN_SCHEMA).parquet(root).filter(F.col("batch") < batch_id)


def _taken_before(spark: SparkSession, out_root: str, batch_id: int, stores: list[str]) -> DataFrame:
    """Offset ranges and last id as the batch before left them.

    Where it left none (a job begun before they were kept), they are worked out once from
    all that earlier batches wrote to ``stores``.
    """
    left = _batch_dir(f"{out_root}/taken", batch_id - 1)
    if batch_id == 0:
        return O.nothing_taken(spark)
    if path_exists(spark, left):
        return spark.read.schema(O.TAKEN_SCHEMA).parquet(left)
    stored = reduce(DataFrame.union, [_stored_before(spark, f"{out_root}/{s}", batch_id) for s in stores])
    ranges = O.merge_ranges(O.offset_ranges(stored)).withColumn("last_id", F.lit(None).cast("bigint"))
    ids = stored.agg(F.max("id_vivienda").alias("last_id")).select(*[F.lit(None).alias(c) for c in ranges.columns[:3]], "last_id")
    return ranges.union(ids)


def _new_messages(batch: DataFrame, taken: DataFrame) -> DataFrame:
    """Each message once, without those of earlier batches."""
    return O.outside_ranges(batch.dropDuplicates(MS.MESSAGE_KEY), taken.filter("first IS NOT NULL"))


# --------------------------------------------------------------------------- listing feed


def ingest_listing_messages(
    feed: DataFrame,
    out_root: str,
    checkpoint: str,
    start_id: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Coerce listing messages and append each valid one, once, as a listing row.

    Copies (same partition and offset) are recognised however late they come, by the
    offset ranges taken so far (``out_root/taken``), so a micro-batch costs the same however
    many came before it. Valid rows go to ``out_root/rows`` with
    new ids from ``start_id`` on (ids continue across batches), invalid ones to
    ``out_root/rejects`` with their reason. Rows carry no code and write no history.
    """
    writer = feed.writeStream.foreachBatch(listing_batch_writer(out_root, start_id))
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def listing_batch_writer(out_root: str, start_id: int = 1):
    """The micro-batch step of :func:`ingest_listing_messages`; re-running a batch id replaces its output."""
    rows_root, rejects_root = f"{out_root}/rows", f"{out_root}/rejects"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        taken = _taken_before(spark, out_root, batch_id, ["rows", "rejects"])
        decoded = MS.decode_listing_messages(_new_messages(batch, taken))
        valid = MS.listing_rows_from_messages(decoded)
        top = taken.agg(F.max("last_id")).first()[0]
        first = start_id if top is None else int(top) + 1
        with_ids = assign_ids(valid, MS.MESSAGE_KEY, id_col="id_vivienda", start=first)
        with_ids.select(
            *MS.MESSAGE_KEY, "id_vivienda", *MS.LISTING_MESSAGE_FIELDS,
            F.lit(None).cast("string").alias("code_vivienda"),
        ).write.mode("overwrite").parquet(_batch_dir(rows_root, batch_id))
        decoded.filter(F.col("reason").isNotNull()).select(*MS.MESSAGE_KEY, "reason", "payload").write.mode(
            "overwrite"
        ).parquet(_batch_dir(rejects_root, batch_id))
        given = spark.read.parquet(_batch_dir(rows_root, batch_id)).agg(F.max("id_vivienda")).first()[0]
        O.write_taken(taken, batch, top if given is None else given, _batch_dir(f"{out_root}/taken", batch_id))

    return run


def ingested_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """The listing rows appended by :func:`ingest_listing_messages` so far."""
    return spark.read.parquet(f"{out_root}/rows").drop("batch")


def ingested_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/rejects").drop("batch")


# --------------------------------------------------------------------------- price events


def apply_price_events(
    feed: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep, per listing, the unit price of its newest valid event by ``id_precio``.

    A streaming aggregation holds the running ``max_by`` per listing in Spark's
    state store, so an older event arriving later loses and a repeated event
    changes nothing. In update mode each micro-batch emits the listings it
    changed; they are written to that batch's folder. Invalid events are set
    aside by :func:`price_event_rejects_stream`.
    """
    decoded = MS.decode_price_events(feed)
    latest = (
        decoded.filter("valid")
        .groupBy("id_vivienda")
        .agg(
            F.max_by("precio_metro_cuadrado", "id_precio").alias("precio_metro_cuadrado"),
            F.max("id_precio").alias("id_precio"),
        )
    )
    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(applied_batch_writer(out_root))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return query


def applied_batch_writer(out_root: str):
    """The micro-batch step of :func:`apply_price_events`: the listings a batch changed, to its own folder."""
    state_root = f"{out_root}/applied"

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(state_root, batch_id))

    return run


def price_event_rejects_stream(feed: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Invalid price events, each once, to ``out_root/rejects`` (replay-safe per batch)."""
    decoded = MS.decode_price_events(feed).select(*MS.MESSAGE_KEY, "valid")

    def run(batch: DataFrame, batch_id: int) -> None:
        taken = _taken_before(batch.sparkSession, out_root, batch_id, ["rejects"])
        new = _new_messages(batch, taken).filter(~F.col("valid"))
        new.select(*MS.MESSAGE_KEY, F.lit("invalid").alias("reason")).write.mode("overwrite").parquet(_batch_dir(f"{out_root}/rejects", batch_id))
        # valid events count as taken too, which keeps the ranges few
        O.write_taken(taken, batch, None, _batch_dir(f"{out_root}/taken", batch_id))

    return (
        decoded.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def applied_prices(spark: SparkSession, out_root: str) -> DataFrame:
    """Per listing, the newest applied unit price and its ``id_precio`` over all batches."""
    deltas = spark.read.parquet(f"{out_root}/applied")
    return deltas.groupBy("id_vivienda").agg(
        F.max_by("precio_metro_cuadrado", "id_precio").alias("precio_metro_cuadrado"),
        F.max("id_precio").alias("id_precio"),
    )


def with_applied_prices(listings: DataFrame, applied: DataFrame) -> DataFrame:
    """The listings table with each listed unit price replaced by its applied one."""
    upd = applied.select("id_vivienda", F.col("precio_metro_cuadrado").alias("_unit"), F.lit(True).alias("_hit"))
    return join_small(listings, upd, "id_vivienda", "left").select(
        *[
            F.when(F.col("_hit").isNotNull(), F.col("_unit")).otherwise(F.col(c)).alias(c)
            if c == "precio_metro_cuadrado"
            else F.col(c)
            for c in S.LISTING_COLUMNS
        ]
    )


# --------------------------------------------------------------------------- landing files


def landing_file_stream(
    spark: SparkSession, landing_root: str, max_files: int | None = None, max_bytes: int | None = None
) -> DataFrame:
    """Landed files as a stream of text rows with lineage.

    The landing folder holds Parquet files of landed lines (the raw listing
    columns with ``file_name`` and ``line_no``), under ``load_date=`` folders.
    A micro-batch takes up to ``max_files`` files, or up to ``max_bytes`` of them,
    which suits many small files better.
    """
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in S.RAW_FILE_COLUMNS]
        + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
        + [T.StructField("load_date", T.StringType())]
    )
    reader = spark.readStream.schema(schema).option("basePath", landing_root)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(landing_root)


def ingest_new_files(
    files: DataFrame, processed_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Clean only the files not seen before and append them to the processed folder.

    The file source's checkpoint remembers every processed file, so a rerun or a
    restart never takes a file twice; each micro-batch overwrites only its own
    ``batch=n`` folder, so a replayed batch adds nothing.
    """
    cleaned = C.clean_listings(files, lineage=["file_name", "line_no", "load_date"])

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.select(*S.CLEAN_LINE_COLUMNS, "load_date").write.mode("overwrite").parquet(
            _batch_dir(processed_root, batch_id)
        )

    return (
        cleaned.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def processed_rows(spark: SparkSession, processed_root: str) -> DataFrame:
    """Everything the landing ingest has processed so far."""
    return spark.read.parquet(processed_root).select(*S.CLEAN_LINE_COLUMNS, "load_date")
