"""Stream jobs over keyed messages, logins, feed files and company links.

Every job takes a streaming DataFrame, output paths and a checkpoint
location, starts a Structured Streaming query and returns its
``StreamingQuery`` handle.  Progress lives in the checkpoint; outputs are
either Spark's exactly-once file sink or :class:`BatchTable` partitions
rewritten whole by each micro-batch, so a stop, a restart or a replayed
batch neither loses nor repeats a row.  ``trigger`` is passed to
``DataStreamWriter.trigger`` (for example ``{"availableNow": True}``).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plinth.functions.hashing import sha256_bytes, sha256_hex
from plinth.functions.parsing import quote_numbers
from plinth.functions.passenger import RECORD
from plinth.operators import graph as graph_ops
from plinth.operators import messages as msg_ops
from plinth.operators.components import connected_components
from plinth.operators.skew import join_spread
from plinth.session import ensure_checkpoint_dir
from plinth.sources import feeds as fd
from plinth.streaming.tables import BatchTable

MESSAGE_OUT = ["key", "value", "partition", "offset"]
MESSAGE_OUT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)
AVRO_OUT_SCHEMA = T.StructType([T.StructField(f.name, T.BinaryType() if f.name == "value" else f.dataType) for f in MESSAGE_OUT_SCHEMA])
LEDGER_SCHEMA = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("first_seen", T.TimestampType())])


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, *, sink_path: str | None = None,
           batch_fn=None, mode: str = "append", name: str | None = None) -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        w = w.queryName(name)
    if trigger:
        w = w.trigger(**trigger)
    if batch_fn is not None:
        return w.foreachBatch(batch_fn).start()
    return w.format("parquet").start(sink_path)


# -- stateless message jobs ---------------------------------------------------

def relay(source: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Copy every message unchanged to a Parquet sink, exactly once."""
    return _start(source, checkpoint, trigger, sink_path=sink_path)


def hash_values(source: DataFrame) -> DataFrame:
    """Non-NULL messages with the value replaced by its hex SHA-256; key kept."""
    return msg_ops.drop_null_values(source).select(
        "key", sha256_hex("value").alias("value"), "partition", "offset"
    )


def stream_hash(source: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return _start(hash_values(source), checkpoint, trigger, sink_path=sink_path)


def _decoded_and_rejected(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    return msg_ops.decode_passengers(batch, ["partition", "offset", "key"])


def json_to_avro(
    source: DataFrame, sink_path: str, errors_path: str, checkpoint: str, trigger: dict | None = None,
    redelivers: bool = False,
) -> StreamingQuery:
    """Transcode JSON passenger messages to bare Avro datums, keys kept.

    Undecodable non-NULL values go to an error table with their raw text;
    the job keeps running.  ``redelivers`` says that the source may deliver a
    message again, as the topic of another job does after a failure.
    """
    spark = source.sparkSession
    out = BatchTable(spark, sink_path, AVRO_OUT_SCHEMA, checkpoint)
    errors = BatchTable(spark, errors_path, T.StructType([
        T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()), T.StructField("value", T.StringType()),
    ]), checkpoint)

    def batch(df: DataFrame, batch_id: int) -> None:
        if redelivers:
            df = _not_read_before(df, [out, errors], batch_id)
        records, rejected = _decoded_and_rejected(df)
        out.write(msg_ops.encode_avro(records, ["partition", "offset", "key"]), batch_id)
        errors.write(rejected, batch_id)

    return _start(source, checkpoint, trigger, batch_fn=batch)


def _not_read_before(df: DataFrame, outputs: list[BatchTable], batch_id: int) -> DataFrame:
    """Messages of a batch, each once, whose partition and offset no earlier batch has written to ``outputs``."""
    at = ["partition", "offset"]
    df = df.dropDuplicates(at)
    for table in outputs:
        df = df.join(table.before(batch_id).select(*at), at, "left_anti")
    return df


def avro_to_table(
    source: DataFrame, table_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Land Avro passenger messages in a typed table, each once however often it is delivered."""
    spark = source.sparkSession
    place = [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("key", T.BinaryType())]
    typed = BatchTable(spark, table_path, T.StructType(place + [T.StructField(f.name, f.dataType) for f in RECORD.fields]), checkpoint)
    quarantine = BatchTable(spark, quarantine_path, T.StructType(
        [*place, T.StructField("value", T.BinaryType()), T.StructField("error", T.StringType())]
    ), checkpoint)

    def batch(df: DataFrame, batch_id: int) -> None:
        records, rejected = msg_ops.decode_avro(_not_read_before(df, [typed, quarantine], batch_id), ["partition", "offset", "key"])
        typed.write(records, batch_id)
        quarantine.write(rejected, batch_id)

    return _start(source, checkpoint, trigger, batch_fn=batch)


def decode_to_table(
    source: DataFrame, table_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Land JSON passenger messages in a typed table; bad values go to a quarantine table."""
    spark = source.sparkSession
    typed = BatchTable(spark, table_path, T.StructType(
        [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
         T.StructField("key", T.BinaryType())] + [T.StructField(f.name, f.dataType) for f in RECORD.fields]
    ), checkpoint)
    quarantine = BatchTable(spark, quarantine_path, T.StructType([
        T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()), T.StructField("value", T.StringType()),
    ]), checkpoint)

    def batch(df: DataFrame, batch_id: int) -> None:
        records, rejected = _decoded_and_rejected(df)
        typed.write(records, batch_id)
        quarantine.write(rejected, batch_id)

    return _start(source, checkpoint, trigger, batch_fn=batch)


# -- deduplication ------------------------------------------------------------

def first_deliveries(batch: DataFrame) -> DataFrame:
    """One message per distinct non-NULL value: the smallest by (timestamp, partition, offset).

    ``min_by`` combines partially before the shuffle, so a value redelivered
    very often is never gathered in one task.
    """
    m = msg_ops.drop_null_values(batch)
    first = m.groupBy("value").agg(
        F.min_by(F.struct("key", "partition", "offset", "timestamp"), F.struct("timestamp", "partition", "offset")).alias("m")
    )
    return first.select(
        F.col("m.key").alias("key"), "value", F.col("m.partition").alias("partition"),
        F.col("m.offset").alias("offset"), F.col("m.timestamp").alias("timestamp"),
    ).withColumn("digest", sha256_bytes("value"))


def dedup(
    source: DataFrame,
    sink_path: str,
    ledger_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    prior_ledger: DataFrame | None = None,
) -> StreamingQuery:
    """Pass each message value through once, the first time it is seen, with no expiry.

    What was seen is kept in Spark's RocksDB state store under the value's
    SHA-256, so a batch costs as much as it has messages, however many came
    before.  ``ledger_path`` gets the digests of the messages passed on; of it
    the job reads, once it starts, what other streams wrote.  ``prior_ledger`` has digests that
    an earlier run delivered.  Of copies within a batch the smallest by
    (timestamp, partition, offset) counts.
    """
    spark = source.sparkSession
    out = BatchTable(spark, sink_path, MESSAGE_OUT_SCHEMA, checkpoint)
    ledger = BatchTable(spark, ledger_path, LEDGER_SCHEMA, checkpoint)
    # All rows of a batch have one current time, also when it is replayed.
    timed = msg_ops.drop_null_values(source).withColumn("_now", F.current_timestamp())
    seen = timed.groupBy(sha256_bytes("value").alias("digest")).agg(
        F.min_by(F.struct("key", "value", "partition", "offset", "timestamp"), F.struct("timestamp", "partition", "offset")).alias("m"),
        F.min("_now").alias("first_batch"), F.max("_now").alias("last_batch"),
    )
    firsts = seen.where("first_batch = last_batch").select("digest", "m.*")

    @cache
    def delivered_before() -> list[DataFrame]:
        """Tables of digests to leave out.  Folders are listed once, not for every batch."""
        others = ledger.others().select("digest")
        return [t.select("digest") for t in (others, prior_ledger) if t is not None and not t.isEmpty()]

    def batch(df: DataFrame, batch_id: int) -> None:
        for known in delivered_before():
            df = df.join(known, "digest", "left_anti")
        fresh = df.persist()
        out.write(fresh, batch_id)
        ledger.write(fresh.select("digest", F.col("timestamp").alias("first_seen")), batch_id)
        fresh.unpersist()

    with _rocksdb_state(spark):
        return _start(firsts, checkpoint, trigger, batch_fn=batch, mode="update")


@contextmanager
def _rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB and save only its changes; a query keeps the settings it starts with."""
    wanted = {
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def bloom_positions(value: F.Column, bits: int, hashes: int) -> F.Column:
    """The ``hashes`` bit positions of a value in a Bloom filter of ``bits`` bits.

    Double hashing (Kirsch and Mitzenmacher 2006) from two 64-bit hashes.
    """
    h1 = F.xxhash64(value)
    h2 = F.xxhash64(F.concat(value, F.lit("\u0001bloom")))
    a = F.pmod(h1, F.lit(bits))
    b = F.pmod(h2, F.lit(bits))
    positions = F.transform(
        F.sequence(F.lit(0), F.lit(hashes - 1)), lambda i: F.pmod(a + i.cast("long") * b, F.lit(bits))
    )
    return F.array_distinct(positions)


def bloom_size(expected_items: int, false_positive_rate: float) -> tuple[int, int]:
    """Bits and hash count for a Bloom filter (the standard optimum)."""
    import math

    bits = int(math.ceil(-expected_items * math.log(false_positive_rate) / (math.log(2) ** 2)))
    hashes = max(1, int(round(bits / expected_items * math.log(2))))
    return bits, hashes


class FilterFull(RuntimeError):
    """More values were emitted than the Bloom filter was sized for."""


def bloom_dedup(
    source: DataFrame,
    sink_path: str,
    bits_path: str,
    checkpoint: str,
    expected_items: int,
    trigger: dict | None = None,
    false_positive_rate: float = 0.001,
) -> StreamingQuery:
    """Deduplicate values against a fixed-size Bloom filter instead of an exact ledger.

    The filter is sized for ``expected_items`` distinct values at
    ``false_positive_rate`` and stored as 64-bit words.  A value is emitted
    when any of its bits is still zero; a false positive may drop a new value,
    but no value is ever emitted twice.  A fuller filter would drop more than
    its rate, so the job fails with :class:`FilterFull` before it emits more
    than ``expected_items`` values; start again with a larger filter then.
    Each batch writes only the words it changes.
    """
    spark = source.sparkSession
    bits, hashes = bloom_size(expected_items, false_positive_rate)
    out = BatchTable(spark, sink_path, MESSAGE_OUT_SCHEMA, checkpoint)
    state = BatchTable(spark, bits_path, T.StructType([T.StructField("word", T.LongType()), T.StructField("mask", T.LongType())]), checkpoint)
    place = [F.floor(F.col("bit") / 64).alias("word"), F.expr("shiftleft(1L, int(bit % 64))").alias("mask")]

    def batch(df: DataFrame, batch_id: int) -> None:
        firsts = first_deliveries(df).withColumn("_bits", bloom_positions(F.col("value"), bits, hashes)).persist()
        known = state.before(batch_id).groupBy("word").agg(F.bit_or("mask").alias("known"))
        probes = firsts.select("digest", F.explode("_bits").alias("bit")).select("digest", *place)
        unset = probes.join(known, "word", "left").where(
            F.coalesce("known", F.lit(0)).bitwiseAND(F.col("mask")) == 0
        )
        fresh = firsts.join(unset.select("digest").distinct(), "digest", "left_semi").persist()
        if out.before(batch_id).count() + fresh.count() > expected_items:
            raise FilterFull(f"the filter was sized for {expected_items} values; size a new one from the source's volume")
        out.write(fresh, batch_id)
        state.write(
            fresh.select(F.explode("_bits").alias("bit")).select(*place).groupBy("word").agg(F.bit_or("mask").alias("mask")), batch_id
        )
        fresh.unpersist()
        firsts.unpersist()

    return _start(source, checkpoint, trigger, batch_fn=batch)


# -- windows over passenger loads ------------------------------------------

LOAD_COLUMNS = ["window_start", "window_end", "line", "messages", "passengers_on", "passengers_off"]


def _window_totals(records: DataFrame, width: str) -> DataFrame:
    return records.groupBy(F.window("stopTime", width).alias("w"), "line").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("passengerOn").cast("long").alias("passengers_on"),
        F.sum("passengersOff").cast("long").alias("passengers_off"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "line", "messages", "passengers_on", "passengers_off")


def line_load_windows(
    source: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None, width: str = "15 minutes"
) -> StreamingQuery:
    """Per-line boarding totals in windows of stopTime, every late message counted.

    Values are deduplicated over the whole stream, then aggregated in update
    mode: each batch writes the windows it changed, and the newest row per
    (window, line) is the current total.  With no watermark no window ever
    closes, so the state grows with the number of windows.
    """
    spark = source.sparkSession
    table = BatchTable(spark, table_path, T.StructType([
        T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
        T.StructField("line", T.StringType()), T.StructField("messages", T.LongType()),
        T.StructField("passengers_on", T.LongType()), T.StructField("passengers_off", T.LongType()),
    ]), checkpoint)
    # The state holds a digest for each value, not its text.
    values = msg_ops.drop_null_values(source).select("value", sha256_bytes("value").alias("digest")).dropDuplicates(["digest"])
    records, _ = msg_ops.decode_passengers(values, [])
    totals = _window_totals(records, width)

    def batch(df: DataFrame, batch_id: int) -> None:
        table.write(df, batch_id)

    return _start(totals, checkpoint, trigger, batch_fn=batch, mode="update")


def line_load_watermarked(
    source: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None,
    width: str = "15 minutes", lateness: str = "1 hour",
) -> StreamingQuery:
    """Per-line window totals that close ``lateness`` after the newest stopTime seen.

    A message whose broker timestamp is more than ``lateness`` after its
    stopTime arrived too late and is dropped; this rule depends on the
    message alone, so the result does not depend on how the stream is cut
    into batches (Spark's own late-row filter lags one batch behind the
    watermark).  The watermark closes windows: each is appended once to a
    Parquet sink when it closes, and state stays bounded by the open windows
    and the redeliveries inside them.
    """
    values = msg_ops.drop_null_values(source).withColumn("digest", sha256_bytes("value"))
    records, _ = msg_ops.decode_passengers(values, ["digest", "timestamp"])
    on_time = records.where(F.col("timestamp") <= F.col("stopTime") + F.expr(f"INTERVAL {lateness}"))
    deduped = on_time.withWatermark("stopTime", lateness).dropDuplicates(["digest", "stopTime"])
    totals = _window_totals(deduped, width)
    return _start(totals, checkpoint, trigger, sink_path=sink_path, mode="append")


# -- shared-IP alerts -----------------------------------------------------------

ALERT_SCHEMA = T.StructType(
    [T.StructField("ip", T.StringType()), T.StructField("shared_at", T.TimestampType()),
     T.StructField("person_id", T.LongType())]
)


USES_SCHEMA = T.StructType(
    [T.StructField("ip", T.StringType()), T.StructField("person_id", T.LongType()),
     T.StructField("used_at", T.TimestampType())]
)


def earliest_two(uses: DataFrame) -> DataFrame:
    """The first uses by the two persons who came first to each ip, ranked 1 and 2.

    Of equal uses the one that is not ``new`` counts.  Spark cuts the rows to
    two an ip in every task before it shuffles them, so a busy ip is never
    gathered in one place.
    """
    firsts = uses.groupBy("ip", "person_id").agg(F.min(F.struct("used_at", "new")).alias("u")).select("ip", "person_id", "u.*")
    rank = F.row_number().over(Window.partitionBy("ip").orderBy("used_at", "person_id"))
    return firsts.withColumn("rank", rank).where("rank <= 2")


def shared_ip_alerts(
    source: DataFrame, alerts_path: str, uses_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Raise an alert per ip when a second person uses it, by event time.

    ``uses_path`` keeps the two earliest first uses by distinct persons of
    each ip.  A late row can move an alert earlier; each batch writes the uses
    and alerts it changed, and the newest alert per ip is current.
    """
    spark = source.sparkSession
    alerts = BatchTable(spark, alerts_path, ALERT_SCHEMA, checkpoint)
    uses = BatchTable(spark, uses_path, USES_SCHEMA, checkpoint)

    def batch(df: DataFrame, batch_id: int) -> None:
        recent = df.where(F.col("ip").isNotNull() & F.col("timestamp").isNotNull()).select(
            "ip", F.col("person_id").cast("bigint").alias("person_id"), F.col("timestamp").alias("used_at"), F.lit(True).alias("new")
        )
        known = uses.before(batch_id).join(recent.select("ip").distinct(), "ip", "left_semi")
        top = earliest_two(
            recent.unionByName(known.select("ip", "person_id", "used_at", F.lit(False).alias("new")))
        ).persist()
        uses.write(top.where("new"), batch_id)
        # Of two persons who came at the same time, the smaller id is named.
        second = F.when(F.min("used_at") == F.max("used_at"), F.min_by("person_id", "rank")).otherwise(F.max_by("person_id", "rank"))
        pairs = top.groupBy("ip").agg(
            F.max("used_at").alias("shared_at"), second.alias("person_id"), F.max("rank").alias("persons"), F.max("new").alias("changed")
        )
        alerts.write(pairs.where("persons = 2 AND changed"), batch_id)
        top.unpersist()

    return _start(source, checkpoint, trigger, batch_fn=batch)


# -- feed files -------------------------------------------------------------------

FEED_TEXT = ["id", "title", "author", "genre", "price", "publish_date", "description"]


def feed_text_rows(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good records of every format as text, tagged with path and format; and rejected records."""
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in FEED_TEXT])
    j = fd.json_lines(files.where(F.col("format") == "json"))
    j_text = F.from_json(quote_numbers(F.col("line")), text_schema)
    j_good = j.where("ok").select("path", "format", *[j_text[c].alias(c) for c in FEED_TEXT])
    c = fd.read_csv_feed(files.where(F.col("format") == "csv"), FEED_TEXT)
    c_good = c.good.select("path", "format", *FEED_TEXT)
    x = fd.xml_records(files.where(F.col("format") == "xml"))
    x_good = x.where("ok").select(
        "path", "format", *[F.col("rec")["_id" if f == "id" else f].alias(f) for f in FEED_TEXT]
    )
    cols = ["path", "format", "pos", "value"]
    rejected = (
        j.where(~F.col("ok")).select("path", "format", "pos", F.col("line").alias("value"))
        .unionByName(c.rejected.select(*cols))
        .unionByName(x.where(~F.col("ok")).select("path", "format", "pos", F.col("element").alias("value")))
    )
    return j_good.unionByName(c_good).unionByName(x_good), rejected


def ingest_feeds(
    source: DataFrame, table_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Parse landed feed files by format as they arrive; bad records go to a quarantine table."""
    spark = source.sparkSession
    table = BatchTable(spark, table_path, T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("format", T.StringType())]
        + [T.StructField(c, T.StringType()) for c in FEED_TEXT]
    ), checkpoint)
    quarantine = BatchTable(spark, quarantine_path, T.StructType([
        T.StructField("application_name", T.StringType()), T.StructField("application_id", T.StringType()),
        T.StructField("time", T.TimestampType()), T.StructField("error_message", T.StringType()),
        T.StructField("value", T.StringType()),
    ]), checkpoint)

    def batch(df: DataFrame, batch_id: int) -> None:
        good, rejected = feed_text_rows(df)
        table.write(good, batch_id)
        quarantine.write(fd.error_records(spark, rejected), batch_id)

    return _start(source, checkpoint, trigger, batch_fn=batch)


# -- incremental components -----------------------------------------------------

LABELS_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("component", T.StringType())])


def current_labels(labels: DataFrame) -> DataFrame:
    """Each name's component from all label rows written so far: labels only ever fall, so the smallest is the newest."""
    return labels.groupBy("name").agg(F.min("component").alias("component"))


def relabelled(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``(name, component)`` of the names whose component changes when ``links`` join the graph.

    ``labels`` has every label row written so far.  The ends of the new links
    are replaced by the components they are in, and only this small graph of
    components is solved.  Rows are returned for new names and for the members of
    components that join one with a smaller name; all other names keep theirs.
    """
    ensure_checkpoint_dir(labels.sparkSession)
    names = graph_ops.endpoint_names(links)
    known = current_labels(labels.join(names, "name", "left_semi"))
    ends = names.join(known, "name", "left").select(
        "name", F.coalesce("component", "name").alias("component"), F.col("component").isNull().alias("new")
    ).checkpoint()
    pairs = graph_ops.usable_links(links).where("source <> target").select("source", "target").distinct()
    for end, other, column in (("source", "target", "src"), ("target", "src", "dst")):
        found = ends.select(F.col("name").alias(end), F.col("component").alias(column))
        pairs = join_spread(pairs, found, [end], spread_by=F.col(other), parts=8).drop(end)
    merged = connected_components(ends.select(F.col("component").alias("id")), pairs).withColumnRenamed("component", "to")
    # No name leaves a component alone, so every row that names a current component tells a current member.
    moved = join_spread(
        labels.select("name", "component"), merged.where("id <> to").withColumnRenamed("id", "component"), ["component"],
        spread_by=F.col("name"), parts=8,
    )
    fresh = ends.where("new").join(merged, F.col("component") == F.col("id"))
    return moved.select("name", F.col("to").alias("component")).distinct().unionByName(fresh.select("name", F.col("to").alias("component")))


def party_components(source: DataFrame, labels_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep component labels of the link graph current as links stream in.

    Each batch writes the labels it changes and no others (see
    :func:`relabelled`); :func:`current_labels` reads the state of all names.
    """
    labels = BatchTable(source.sparkSession, labels_path, LABELS_SCHEMA, checkpoint)

    def batch(df: DataFrame, batch_id: int) -> None:
        labels.write(relabelled(labels.before(batch_id), df), batch_id)

    return _start(source, checkpoint, trigger, batch_fn=batch)
