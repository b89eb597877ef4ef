"""Book-feed queries over the ``feed_files`` table of a folder.

``feed_files`` holds landed files as rows: ``file_id, path, format,
received_at, body``.  Queries return DataFrames; :func:`run_ingest` and
:func:`upsert_catalog` are the jobs that write tables.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.sources import feeds as fd
from plinth.operators.ordering import previous_in_key, running_sum
from plinth.session import ensure_checkpoint_dir, read_table, scratch_path

log = logging.getLogger(__name__)

BOOK_COLUMNS = ["id", "title", "author", "genre", "price", "publish_date", "description"]
CSV_COLUMNS = BOOK_COLUMNS + ["isbn"]
XML_COLUMNS = ["_id", "author", "title", "genre", "price", "publish_date", "description"]
CATALOG_COLUMNS = ["book_id", "title", "author", "genre", "price", "publish_date", "description", "path"]


def feed_files(spark: SparkSession, folder: str, fmt: str | None = None) -> DataFrame:
    files = read_table(spark, folder, "feed_files").select("file_id", "path", "format", "received_at", "body")
    return files.where(F.col("format") == fmt) if fmt else files


def json_feed(spark: SparkSession, folder: str) -> fd.Quarantined:
    return fd.read_json_feed(feed_files(spark, folder, "json"))


def csv_feed(spark: SparkSession, folder: str) -> fd.Quarantined:
    return fd.read_csv_feed(feed_files(spark, folder, "csv"), CSV_COLUMNS)


def xml_feed(spark: SparkSession, folder: str) -> fd.Quarantined:
    return fd.read_xml_feed(feed_files(spark, folder, "xml"))


def _ingested(spark: SparkSession, folder: str, fmt: str) -> DataFrame:
    """Good rows of one format, after they and the error records were written to a fresh folder."""
    base = scratch_path(spark, f"ingest-{fmt}")
    counts = run_ingest(spark, folder, fmt, f"{base}/good", f"{base}/errors")
    log.info("%s feed: %d records accepted, %d rejected, in %s", fmt, counts["accepted"], counts["rejected"], base)
    return spark.read.parquet(f"{base}/good")


def ingest_json_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Good book records of every JSON feed file; bad lines are set aside, never failing the read."""
    return _ingested(spark, folder, "json").select(*BOOK_COLUMNS)


def ingest_json_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON object of the JSON feed files, with columns and types found from the data; other lines set aside."""
    base = scratch_path(spark, "ingest-json-inferred")
    found = fd.read_json_inferred(feed_files(spark, folder, "json"))
    found.good.write.parquet(f"{base}/good")
    fd.error_records(spark, found.rejected).write.parquet(f"{base}/errors")
    return spark.read.schema(found.good.schema).parquet(f"{base}/good")


# Good JSON book lines in DuckDB: a JSON object whose present fields have the
# book types (integer id, number price, yyyy-MM-dd date, text otherwise).
INGEST_JSON_FEED_SQL = r"""
WITH lines AS (
  SELECT unnest(string_split_regex(body, '\r?\n')) AS line FROM feed_files WHERE format = 'json'),
rec AS (
  SELECT line FROM lines
  WHERE trim(line) <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'
    AND coalesce(json_type(line, '$.id'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(line, '$.price'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
    AND coalesce(json_type(line, '$.title'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(line, '$.author'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(line, '$.genre'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(line, '$.description'), 'NULL') IN ('VARCHAR', 'NULL')
    AND (coalesce(json_type(line, '$.publish_date'), 'NULL') = 'NULL'
         OR (json_type(line, '$.publish_date') = 'VARCHAR'
             AND regexp_full_match(line ->> '$.publish_date', '\d{4}-\d{2}-\d{2}')
             AND try_strptime(line ->> '$.publish_date', '%Y-%m-%d') IS NOT NULL)))
SELECT CAST(line ->> '$.id' AS BIGINT) AS id, line ->> '$.title' AS title, line ->> '$.author' AS author,
       line ->> '$.genre' AS genre, CAST(line ->> '$.price' AS DOUBLE) AS price,
       CAST(line ->> '$.publish_date' AS DATE) AS publish_date, line ->> '$.description' AS description
FROM rec
"""


def ingest_csv_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Good book records of every CSV feed file, aligned by each file's own header; wrong field counts set aside."""
    return _ingested(spark, folder, "csv").select(*CSV_COLUMNS)


# CSV records in DuckDB by the same field rule: split at commas outside
# quotes, an open quote runs to the end of the line, quotes stripped, empty
# fields NULL, values placed under their own file's header names.
INGEST_CSV_FEED_SQL = r"""
WITH files AS (
  SELECT file_id, string_split_regex(body, '\r?\n') AS ls FROM feed_files WHERE format = 'csv'),
fields AS (
  SELECT file_id, ls[1] AS header, unnest(ls[2:]) AS line FROM files),
parsed AS (
  SELECT list_transform(regexp_extract_all(',' || header, ',((?:[^,"]|"[^"]*"?)*)', 1),
           lambda f: nullif(CASE WHEN starts_with(f, '"') THEN regexp_replace(f, '^"|"$', '', 'g') ELSE f END, '')) AS names,
         list_transform(regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1),
           lambda f: nullif(CASE WHEN starts_with(f, '"') THEN regexp_replace(f, '^"|"$', '', 'g') ELSE f END, '')) AS vals
  FROM fields WHERE line <> '')
SELECT vals[list_position(names, 'id')] AS id, vals[list_position(names, 'title')] AS title,
       vals[list_position(names, 'author')] AS author, vals[list_position(names, 'genre')] AS genre,
       vals[list_position(names, 'price')] AS price, vals[list_position(names, 'publish_date')] AS publish_date,
       vals[list_position(names, 'description')] AS description, vals[list_position(names, 'isbn')] AS isbn
FROM parsed WHERE len(vals) = len(names)
"""


def ingest_xml_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Good book elements of every XML feed file; malformed elements set aside while later ones still load."""
    return _ingested(spark, folder, "xml").select(*XML_COLUMNS)


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text of every rejected JSON line, CSV line and XML element, with its file."""
    cols = ["file_id", "path", "format", "pos", "value"]
    return (
        json_feed(spark, folder).rejected.select(*cols)
        .unionByName(csv_feed(spark, folder).rejected.select(*cols))
        .unionByName(xml_feed(spark, folder).rejected.select(*cols))
    )


def feed_error_records(spark: SparkSession, folder: str) -> DataFrame:
    """The audit trail: one error record per rejected record of any format."""
    return fd.error_records(spark, rejected_records(spark, folder))


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected records per format that has at least one file."""
    files = feed_files(spark, folder)
    outcomes = (
        fd.json_lines(files.where(F.col("format") == "json")).select("format", "ok")
        .unionByName(fd.csv_records(files.where(F.col("format") == "csv")).select("format", "ok"))
        .unionByName(fd.xml_records(files.where(F.col("format") == "xml")).select("format", "ok"))
    )
    counts = outcomes.groupBy("format").agg(
        F.count_if("ok").alias("accepted"), F.count_if(~F.col("ok")).alias("rejected")
    )
    formats = files.where(F.col("format").isin("json", "csv", "xml")).select("format").distinct()
    return formats.join(counts, "format", "left").select(
        "format",
        F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
    )


def feed_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected records per landed file, by the rules of its format.

    The per-file view of ``ingest_counts``: a file whose rejected share
    jumps points at a broken producer.  Files with no records show zeros.
    """
    files = feed_files(spark, folder)
    keys = ["file_id", "path", "format", "received_at"]
    outcomes = (
        fd.json_lines(files.where(F.col("format") == "json")).select(*keys, "ok")
        .unionByName(fd.csv_records(files.where(F.col("format") == "csv")).select(*keys, "ok"))
        .unionByName(fd.xml_records(files.where(F.col("format") == "xml")).select(*keys, "ok"))
    )
    counts = outcomes.groupBy("file_id").agg(
        F.count_if("ok").alias("accepted"), F.count_if(~F.col("ok")).alias("rejected")
    )
    return files.select(*keys).join(counts, "file_id", "left").select(
        *keys,
        F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
    )


def run_ingest(
    spark: SparkSession, folder: str, fmt: str, good_path: str, errors_path: str, at: dt.datetime | None = None
) -> dict[str, int]:
    """Write one format's good rows and error records; return accepted and rejected counts.

    Both tables are written in full (overwrite), so a retry gives the same
    result.  The counts are read back from what was written.
    """
    q = {"json": json_feed, "csv": csv_feed, "xml": xml_feed}[fmt](spark, folder)
    q.good.write.mode("overwrite").parquet(good_path)
    fd.error_records(spark, q.rejected, at).write.mode("overwrite").parquet(errors_path)
    return {
        "accepted": spark.read.parquet(good_path).count(),
        "rejected": spark.read.parquet(errors_path).count(),
    }


# -- catalog ------------------------------------------------------------------

def book_versions(files: DataFrame) -> DataFrame:
    """Every good book record of every format with its book_id and version keys.

    The version key orders records by file received_at, then file_id, then
    position in the file, so the greatest key is the latest version.
    """
    keys = ["received_at", "file_id", "pos", "path"]
    j = fd.read_json_feed(files.where(F.col("format") == "json")).good.select(
        *keys, F.col("id").alias("book_id"), "title", "author", "genre", "price", "publish_date", "description"
    )
    c = fd.read_csv_feed(files.where(F.col("format") == "csv"), CSV_COLUMNS).good.select(
        *keys,
        F.col("id").try_cast("bigint").alias("book_id"),
        "title",
        "author",
        "genre",
        F.col("price").try_cast("double").alias("price"),
        F.try_to_date("publish_date", fd.DATE_FORMAT).alias("publish_date"),
        "description",
    )
    x = fd.read_xml_feed(files.where(F.col("format") == "xml")).good.select(
        *keys,
        F.regexp_replace("_id", "^bk", "").try_cast("bigint").alias("book_id"),
        "title",
        "author",
        "genre",
        "price",
        "publish_date",
        "description",
    )
    return j.unionByName(c).unionByName(x).where(F.col("book_id").isNotNull())


def latest_books(versions: DataFrame) -> DataFrame:
    """The latest version of each book_id.

    ``max_by`` over the version key combines partially before the shuffle,
    so a book with many versions never gathers them in one place.
    """
    payload = ["title", "author", "genre", "price", "publish_date", "description", "path", "received_at", "file_id", "pos"]
    best = versions.groupBy("book_id").agg(
        F.max_by(F.struct(*payload), F.struct("received_at", "file_id", "pos")).alias("b")
    )
    return best.select("book_id", *[F.col("b")[c].alias(c) for c in payload])


def book_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog after all feeds were merged into it: latest version of each book."""
    catalog = upsert_catalog(spark, feed_files(spark, folder), scratch_path(spark, "book-catalog"))
    return catalog.select(*CATALOG_COLUMNS)


def book_catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each book in the feeds, with the time it was valid."""
    return book_history(book_versions(feed_files(spark, folder)))


def book_history(records: DataFrame) -> DataFrame:
    """Versions of each book from its records, one row per run of equal values.

    The last record of a file counts; files follow each other by received_at,
    then file_id.  A version is valid until the next one begins.
    """
    ensure_checkpoint_dir(records.sparkSession)
    values = ["title", "author", "genre", "price", "publish_date", "description"]
    per_file = records.groupBy("book_id", "received_at", "file_id", "path").agg(F.max_by(F.struct(*values), "pos").alias("book"))
    day = F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000))
    begun = previous_in_key(per_file.checkpoint(), "book_id", ["received_at", "file_id"], "book", "before", day)
    begun = begun.where(~F.col("book").eqNullSafe(F.col("before"))).withColumn("at", F.struct("received_at", "file_id"))
    numbered = running_sum(begun.withColumn("one", F.lit(1)).checkpoint(), ["book_id"], "at", "one", "version", day)
    numbered = numbered.withColumn("version", F.col("version").cast("int")).checkpoint()
    following = numbered.select("book_id", (F.col("version") - 1).alias("version"), F.col("received_at").alias("valid_to"))
    return numbered.join(following, ["book_id", "version"], "left").select(
        "book_id", "version", F.col("received_at").alias("valid_from"), "valid_to", "book.*", "path"
    )


def upsert_catalog(spark: SparkSession, files: DataFrame, catalog_dir: str) -> DataFrame:
    """Merge new feed files into the catalog at ``catalog_dir`` by book_id.

    The catalog is a series of snapshots ``version=N``; a merge reads the
    newest one, keeps the latest version of each book across it and the new
    records, and writes snapshot N+1.  Re-running on the same files gives the
    same content.  Returns the new snapshot.
    """
    try:
        existing = spark.read.parquet(catalog_dir)
        current = existing.agg(F.max("version")).first()[0]
    except AnalysisException as e:
        # No folder, or one without a snapshot, is a new catalog; anything else is an error.
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        existing, current = None, None
    merged = book_versions(files)
    if current is not None:
        old = existing.where(F.col("version") == current).drop("version")
        merged = merged.unionByName(old.select(*merged.columns))
    nxt = 0 if current is None else current + 1
    latest_books(merged).write.mode("overwrite").parquet(f"{catalog_dir}/version={nxt}")
    return spark.read.parquet(f"{catalog_dir}/version={nxt}")
