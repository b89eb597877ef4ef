"""Quarantining readers for JSON, CSV and XML book feeds.

A feed is a table of landed files, ``(file_id, path, format, received_at,
body)``; :func:`files_from_paths` builds one from files on storage.  Every
reader splits its records into good rows and rejected raw records and never
fails the read.  Parsing is done by Spark's own JSON and XML expressions and
by a quote-aware split for CSV, all JVM-side: the work is spread over the
files' rows and nothing passes through the driver.

Record rules:

* JSON: every line that is not blank is one record; it is good when it is a
  single JSON object, and nothing else, whose present fields fit the schema.
* CSV: the first line of a file is its header; each later non-empty line is
  a record, good when it has exactly as many fields as the header.  Fields
  split at commas outside double quotes, a quote left open runs to the end
  of the line, surrounding quotes are removed, an empty field is NULL.
  Values land under their own file's header names, so reordered and extra
  columns align by name.
* XML: each ``book`` element is a record, good when it is well-formed; a
  malformed element does not stop the elements after it.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.functions.parsing import JSON_SPACE, fits_schema, parse_once, quote_numbers, strict_json
from plinth.operators.records import SchemaMismatch
from plinth.session import scratch_path

# The book record as the JSON and XML feeds type it.
BOOK_JSON_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("publish_date", T.DateType()),
        T.StructField("description", T.StringType()),
    ]
)
BOOK_XML_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in ["_id", "author", "title", "genre", "price", "publish_date", "description"]]
)
# Column order for CSV books; columns outside this list follow by name.
BOOK_CSV_ORDER = ["id", "title", "author", "genre", "price", "publish_date", "description"]

DATE_FORMAT = "yyyy-MM-dd"
CORRUPT = "_corrupt"
FILE_COLUMNS = ["file_id", "path", "format", "received_at"]


@dataclass(frozen=True)
class Quarantined:
    """Good rows and rejected raw records of one read.

    ``rejected`` has the file columns, ``pos`` (record position in the file)
    and ``value`` (the raw record text).
    """

    good: DataFrame
    rejected: DataFrame
    cached: tuple[DataFrame, ...] = ()

    def unpersist(self) -> None:
        """Release the full-width reads that this result keeps cached, if any."""
        for df in self.cached:
            df.unpersist()


def files_from_paths(spark: SparkSession, paths: list[str] | str, fmt: str) -> DataFrame:
    """A feed table from files on storage: one row per file with its whole text.

    received_at is the file's modification time; file_id is a stable hash of
    the path.
    """
    raw = spark.read.text(paths, wholetext=True)
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_path").alias("path"),
        F.lit(fmt).alias("format"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )


def _lines(files: DataFrame) -> DataFrame:
    """(file columns, pos, line): each body split at line breaks, positions from 0."""
    present = [c for c in FILE_COLUMNS if c in files.columns]
    return files.select(*present, F.posexplode(F.split("body", "\r?\n")).alias("pos", "line"))


def error_records(spark: SparkSession, rejected: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Audit rows for rejected records: application, one read time, message, raw value."""
    at = at or dt.datetime.now(dt.timezone.utc)
    sc = spark.sparkContext
    return rejected.select(
        F.lit(sc.appName).alias("application_name"),
        F.lit(sc.applicationId).alias("application_id"),
        F.lit(at).cast("timestamp").alias("time"),
        F.lit("Corrupt record").alias("error_message"),
        F.col("value").cast("string").alias("value"),
    )


def run_load(spark: SparkSession, read: Quarantined, good_path: str, errors_path: str) -> dict[str, int]:
    """Write a read's good rows and one error record per rejected record; return how many there are of each."""
    read.good.write.mode("overwrite").parquet(good_path)
    error_records(spark, read.rejected).write.mode("overwrite").parquet(errors_path)
    return {"accepted": spark.read.parquet(good_path).count(), "rejected": spark.read.parquet(errors_path).count()}


# -- JSON ---------------------------------------------------------------------

# Names of variant types that columns have another name for; decimals become DOUBLE.
_VARIANT_TYPE = re.compile(r"\b(?:OBJECT(?=<)|(?:VOID|VARIANT|FLOAT|DECIMAL\(\d+, ?\d+\))(?=[,>]))")
_COLUMN_TYPES = {"OBJECT": "STRUCT", "VOID": "STRING", "VARIANT": "STRING"}


def _parsed_json(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Non-blank lines with their typed parse ``rec`` and outcome ``ok``."""
    lines = lines.where(F.btrim("line", F.lit(JSON_SPACE)) != "")
    full = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "dateFormat": DATE_FORMAT}
    staged = strict_json(parse_once(lines, F.from_json("line", full, opts), "rec"), F.col("line"), "_json")
    ok = F.col("rec").isNotNull() & F.col("rec")[CORRUPT].isNull() & fits_schema("_json", schema)
    return staged.withColumn("ok", F.coalesce(ok, F.lit(False))).drop("_json")


def json_lines(files: DataFrame, schema: T.StructType = BOOK_JSON_SCHEMA) -> DataFrame:
    """Non-blank lines with their parse and outcome: file columns, pos, line, rec, ok."""
    return _parsed_json(_lines(files), schema)


def read_json_feed(files: DataFrame, schema: T.StructType = BOOK_JSON_SCHEMA) -> Quarantined:
    staged = json_lines(files, schema)
    present = [c for c in FILE_COLUMNS if c in files.columns]
    good = staged.where("ok").select(*present, "pos", *[F.col("rec")[f.name].alias(f.name) for f in schema.fields])
    bad = staged.where(~F.col("ok")).select(*present, "pos", F.col("line").alias("value"))
    return Quarantined(good, bad)


def read_json_inferred(files: DataFrame) -> Quarantined:
    """JSON objects, one per line, with one column per field name found in any of them.

    Integers give BIGINT, numbers DOUBLE and text STRING; lists and objects keep
    their structure.  Where values of a field differ in kind the column is
    STRING, with numbers spelt as in the file.  The types come from one
    aggregation.  Book columns come first, others by name.  Lines that are not
    one JSON object are rejected.
    """
    lines = _lines(files).where(F.btrim("line", F.lit(JSON_SPACE)) != "")
    staged = strict_json(lines, F.col("line"), "_json")
    present = [c for c in FILE_COLUMNS if c in files.columns]
    bad = staged.where(F.col("_json").isNull()).select(*present, "pos", F.col("line").alias("value"))
    objects = staged.where(F.col("_json").isNotNull())
    found = objects.agg(F.schema_of_variant_agg(F.try_variant_get("_json", "$[0]", "variant"))).first()[0]
    if not found.startswith("OBJECT<"):
        return Quarantined(objects.select("line").limit(0).drop("line"), bad)
    schema = T.DataType.fromDDL(_VARIANT_TYPE.sub(lambda m: _COLUMN_TYPES.get(m[0], "DOUBLE"), found))
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    parsed = parse_once(parse_once(objects.select("line"), F.from_json("line", schema), "typed"), F.from_json(quote_numbers(F.col("line")), texts), "text")
    n = len(schema.fields)
    # Columns go by position, since names may differ by case only.
    flat = parsed.select("typed.*", "text.*").toDF(*[f"c{i}" for i in range(2 * n)])

    def value(i: int, f: T.StructField) -> Column:
        typed, text = F.col(f"c{i}"), F.col(f"c{n + i}")
        if isinstance(f.dataType, T.StringType):
            # Lists and objects within a text column keep their own spelling.
            return F.when(typed.rlike(r"^[\[{]"), typed).otherwise(text).alias(f.name)
        return typed.alias(f.name)

    known = {name: i for i, name in enumerate(BOOK_CSV_ORDER)}
    order = sorted(enumerate(schema.fields), key=lambda f: known.get(f[1].name, len(known)))
    return Quarantined(flat.select(*[value(i, f) for i, f in order]), bad)


def read_json_quarantine(
    spark: SparkSession, paths: list[str] | str, schema: T.StructType | None = BOOK_JSON_SCHEMA
) -> Quarantined:
    """Line-delimited JSON files, read line by line (no whole-file buffering).

    With ``schema=None`` the reader infers the schema from the well-formed lines.
    """
    if schema is None:
        schema = spark.read.option("mode", "DROPMALFORMED").json(paths).schema
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    staged = _parsed_json(lines, schema)
    good = staged.where("ok").select("path", *[F.col("rec")[f.name].alias(f.name) for f in schema.fields])
    bad = staged.where(~F.col("ok")).select("path", F.col("line").alias("value"))
    return Quarantined(good, bad)


# -- CSV ----------------------------------------------------------------------

# One field: runs of characters other than comma and quote, or quoted runs
# that may be left open to the end of the line.  Each match starts at its
# comma, so a leading comma is added to the line.  The quantifiers are
# possessive, so the matcher never backtracks and never recurses per
# character on long lines.
_CSV_FIELD = r',((?:[^,"]++|"[^"]*+"?+)*+)'


def csv_fields(line: Column) -> Column:
    """The raw fields of one CSV line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)


def _unquote(field: Column) -> Column:
    stripped = F.when(field.startswith('"'), F.regexp_replace(field, r'^"|"$', "")).otherwise(field)
    return F.when(stripped == "", F.lit(None)).otherwise(stripped)


def csv_records(files: DataFrame) -> DataFrame:
    """Records of CSV bodies with their own file's header: file columns, pos, line, names, fields, ok."""
    present = [c for c in FILE_COLUMNS if c in files.columns]
    with_header = files.select(
        *present,
        F.transform(csv_fields(F.element_at(F.split("body", "\r?\n"), 1)), _unquote).alias("names"),
        "body",
    )
    lines = with_header.select(
        *present, "names", F.posexplode(F.split("body", "\r?\n")).alias("pos", "line")
    ).where((F.col("pos") > 0) & (F.col("line") != ""))
    fields = F.transform(csv_fields(F.col("line")), _unquote)
    return lines.withColumn("fields", fields).withColumn("ok", F.size("fields") == F.size("names"))


def csv_columns(files: DataFrame) -> list[str]:
    """Union of header names over all files, book order first."""
    return _all_names(files.select(F.transform(csv_fields(F.element_at(F.split("body", "\r?\n"), 1)), _unquote).alias("names")))


def _all_names(headers: DataFrame) -> list[str]:
    """The distinct ``names`` of all headers, of which there are a handful however many files there are."""
    names = headers.select(F.explode("names").alias("n")).where(F.col("n").isNotNull()).distinct().collect()
    found = {r["n"] for r in names}
    ordered = [c for c in BOOK_CSV_ORDER if c in found]
    return ordered + sorted(found - set(ordered))


def read_csv_feed(files: DataFrame, columns: list[str] | None = None) -> Quarantined:
    """Good CSV records aligned by header name (all STRING) and rejected lines."""
    present = [c for c in FILE_COLUMNS if c in files.columns]
    return _aligned(csv_records(files), [*present, "pos"], columns or csv_columns(files))


def _aligned(staged: DataFrame, keep: list[str], columns: list[str]) -> Quarantined:
    def value(name: str) -> Column:
        at = F.array_position(F.col("names"), name).cast("int")
        return F.when(at > 0, F.try_element_at(F.col("fields"), at)).alias(name)

    good = staged.where("ok").select(*keep, *[value(c) for c in columns])
    return Quarantined(good, staged.where(~F.col("ok")).select(*keep, F.col("line").alias("value")))


def csv_headers(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """``(path, header)``: the first line of every CSV file, found in one scan.

    Only the split that starts each file can hold its first line; row ids
    increase in read order within a split, so the smallest id per file is
    its first line.  No file is read whole.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        "value",
    )
    first = lines.where(F.col("block") == 0).groupBy("path").agg(F.min_by("value", "row").alias("header"))
    return first


def read_csv_grouped(spark: SparkSession, paths: list[str] | str, **options: str) -> Quarantined:
    """CSV files with differing headers, read by Spark's CSV reader one header group at a time.

    Files are grouped by their header line first, since one read takes one
    header layout; each group is read permissively with every column as
    text and a corrupt-record column (a row with too few or too many fields
    is corrupt), and the groups are unioned by column name, so reordered
    and extra columns align.  Each group's read is cached at full width
    (call ``unpersist`` on the result when done).  Only the file-to-header
    listing reaches the driver, as Spark's own file listing does.
    """
    groups: dict[str, list[str]] = {}
    cached: list[DataFrame] = []
    for r in csv_headers(spark, paths).collect():
        groups.setdefault(r["header"], []).append(r["path"])
    goods, bads = [], []
    for header, files in sorted(groups.items()):
        names = [n if n is not None else f"_c{i}" for i, n in enumerate(_split_header(header))]
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names] + [T.StructField(CORRUPT, T.StringType())])
        # Persisted at full width: a read that prunes columns would test
        # rows by fewer fields, and Spark refuses a raw read of the corrupt
        # column alone.
        base = (
            spark.read.schema(schema)
            .options(header="true", mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT, **options)
            .csv(files)
            .withColumn("path", F.col("_metadata.file_path"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        cached.append(base)
        goods.append(base.where(F.col(CORRUPT).isNull()).drop(CORRUPT))
        bads.append(base.where(F.col(CORRUPT).isNotNull()).select("path", F.col(CORRUPT).alias("value")))
    if not goods:
        empty = spark.createDataFrame([], "path string, value string")
        return Quarantined(empty.select("path"), empty)
    good = goods[0]
    for g in goods[1:]:
        good = good.unionByName(g, allowMissingColumns=True)
    bad = bads[0]
    for b in bads[1:]:
        bad = bad.unionByName(b)
    return Quarantined(good, bad, tuple(cached))


def _split_header(header: str) -> list[str | None]:
    """Header names by the same quote-aware rule as the records."""
    fields = re.findall(r',((?:[^,"]+|"[^"]*"?)*)', "," + header)
    out = []
    for f in fields:
        if f.startswith('"'):
            f = f[1:]
            if f.endswith('"'):
                f = f[:-1]
        out.append(f or None)
    return out


def read_csv_inferred(spark: SparkSession, paths: list[str] | str, **options: str) -> DataFrame:
    """CSV files with a header, column types inferred from the data by the reader.

    The reader infers the types in one pass; the files are then read as text
    and each column converted with ``try_cast``, so a value that does not fit
    its column's type (a misaligned or damaged row) becomes NULL instead of
    failing the whole read.
    """
    reader = spark.read.options(header="true", **options)
    inferred = reader.option("inferSchema", "true").csv(paths).schema
    text = reader.option("inferSchema", "false").csv(paths)
    return text.select(
        *[
            F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name)
            if not isinstance(f.dataType, T.StringType)
            else F.col(f"`{f.name}`")
            for f in inferred.fields
        ]
    )


def read_csv_record(spark: SparkSession, paths: list[str] | str, record: T.StructType, **options: str) -> DataFrame:
    """CSV files with a header, bound to ``record`` by column name; ``options`` go to Spark's CSV reader.

    Text columns keep their text, even where it looks like a number.  Raises
    :class:`SchemaMismatch` naming the columns that are missing or that hold a
    value their type cannot take.
    """
    text = spark.read.options(header="true", **options).csv(paths)
    missing = [f.name for f in record.fields if f.name not in text.columns]
    if missing:
        raise SchemaMismatch(f"missing column(s) for record: {', '.join(missing)}")
    typed = [f for f in record.fields if not isinstance(f.dataType, T.StringType)]
    wrong = [F.count_if(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()).alias(f.name) for f in typed]
    counts = text.agg(*wrong).first().asDict() if wrong else {}
    if any(counts.values()):
        raise SchemaMismatch("values that do not fit their column: " + ", ".join(f"{n} in {c}" for c, n in counts.items() if n))
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in record.fields])


# -- XML ----------------------------------------------------------------------

# An element ends at its end tag.  One without an end tag stops before the
# next element, at the end of the list or at the end of the file, so it
# takes no good record with it.
_ELEMENT = r"(?s)<{row}\b[^>]*/>|<{row}\b.*?(?:</{row}>|(?=<{row}\b)|(?=</{root}>)|\z)"


def xml_elements(files: DataFrame, row_tag: str = "book", root_tag: str = "catalog") -> DataFrame:
    """(file columns, pos, element): every row-tag element of each body, in order, unclosed ones included."""
    pattern = _ELEMENT.format(row=row_tag, root=root_tag)
    present = [c for c in FILE_COLUMNS if c in files.columns]
    return files.select(
        *present, F.posexplode(F.regexp_extract_all("body", F.lit(pattern), 0)).alias("pos", "element")
    )


def _as_text(kind: T.DataType) -> T.DataType:
    """The same structure with text for every single value."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_as_text(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in kind.fields])
    return T.StringType()


def xml_records(
    files: DataFrame, record: T.StructType = BOOK_XML_SCHEMA, row_tag: str = "book", root_tag: str = "catalog"
) -> DataFrame:
    """Elements with their text-typed parse and outcome: file columns, pos, element, rec, ok."""
    schema = T.StructType([*_as_text(record).fields, T.StructField(CORRUPT, T.StringType())])
    rec = F.from_xml("element", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    staged = parse_once(xml_elements(files, row_tag, root_tag), rec, "rec")
    ok = F.col("rec").isNotNull() & F.col("rec")[CORRUPT].isNull()
    return staged.withColumn("ok", F.coalesce(ok, F.lit(False)))


def read_xml_feed(files: DataFrame) -> Quarantined:
    """Good book elements (price DOUBLE, publish_date DATE) and malformed elements.

    Well-formedness alone decides; a price or date that does not convert
    gives NULL.
    """
    return _books(xml_records(files), [*[c for c in FILE_COLUMNS if c in files.columns], "pos"])


def _books(staged: DataFrame, keep: list[str]) -> Quarantined:
    r = F.col("rec")
    good = staged.where("ok").select(
        *keep,
        r["_id"].alias("_id"),
        r["author"].alias("author"),
        r["title"].alias("title"),
        r["genre"].alias("genre"),
        F.expr("try_cast(rec.price AS DOUBLE)").alias("price"),
        F.try_to_date(r["publish_date"], DATE_FORMAT).alias("publish_date"),
        r["description"].alias("description"),
    )
    return Quarantined(good, staged.where(~F.col("ok")).select(*keep, F.col("element").alias("value")))


def read_xml_quarantine(
    spark: SparkSession, paths: list[str] | str, row_tag: str = "book", root_tag: str = "catalog",
    schema: T.StructType | None = None,
) -> Quarantined:
    """XML files whose records are the ``row_tag`` elements below ``root_tag``.

    Books get the book columns.  Other records get ``schema``, or else the one
    that Spark's XML reader infers; attributes start with an underscore.  A
    value that does not fit its column's type gives NULL.  Files are cut at the
    end tags of their records, so that many tasks share a large one; a record that a
    file breaks off just before its end tag counts as closed.
    """
    end = f"</{row_tag}>"
    parts = spark.read.text(paths, lineSep=end).select(
        F.col("_metadata.file_path").alias("path"), F.concat("value", F.lit(end)).alias("body")
    )
    if schema is None and row_tag == "book":
        return _books(xml_records(parts), ["path"])
    if schema is None:
        inferred = spark.read.option("rowTag", row_tag).option("mode", "DROPMALFORMED").xml(paths).schema
        schema = T.StructType([f for f in inferred.fields if f.name != "_corrupt_record"])
    staged = xml_records(parts, schema, row_tag, root_tag)
    good = staged.where("ok").select(
        "path", *[F.col("rec")[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    return Quarantined(good, staged.where(~F.col("ok")).select("path", F.col("element").alias("value")))


def read_csv_quarantine(spark: SparkSession, paths: list[str] | str) -> Quarantined:
    """CSV files by the rules of :func:`read_csv_feed`, read line by line, so that many tasks share a large file.

    A line that repeats its file's header is a header too, as in files that were joined end to end.
    """
    headers = csv_headers(spark, paths).withColumn("names", F.transform(csv_fields(F.col("header")), _unquote))
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")).where("line <> ''")
    staged = lines.join(headers, "path").where("line <> header").withColumn("fields", F.transform(csv_fields(F.col("line")), _unquote))
    return _aligned(staged.withColumn("ok", F.size("fields") == F.size("names")), ["path"], _all_names(headers))


_COUNTED = "path string, block long, row long, quotes long, value string, before long, even_start long, odd_start long, first boolean"


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to lines in file order what comes before them in their split.

    That is the number of quotes, the last row with an even and with an odd number
    of quotes before it (-1: none), and whether the line is the split's first.
    """
    split, total, last = None, 0, [-1, -1]
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        paths, blocks, rows, quotes = (batch.column(c) for c in ("path", "block", "row", "quotes"))
        blocks, rows, quotes = blocks.to_numpy(), rows.to_numpy(), quotes.to_numpy()
        changed = pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False) | (blocks[1:] != blocks[:-1])
        cuts = [0, *(np.flatnonzero(changed) + 1), n]
        before, starts, first = np.empty(n, np.int64), np.empty((2, n), np.int64), np.zeros(n, bool)
        for lo, hi in zip(cuts, cuts[1:]):
            here = (paths[lo].as_py(), blocks[lo])
            if here != split:
                split, total, last, first[lo] = here, 0, [-1, -1], True
            sums = total + np.cumsum(quotes[lo:hi])
            before[lo:hi] = sums - quotes[lo:hi]
            for odd in (0, 1):
                begun = np.where(before[lo:hi] % 2 == odd, rows[lo:hi], last[odd])
                starts[odd, lo:hi] = np.maximum.accumulate(begun)
                last[odd] = starts[odd, hi - 1]
            total = sums[-1]
        added = [pa.array(a) for a in (before, starts[0], starts[1], first)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "before", "even_start", "odd_start", "first"])


def csv_quoted_records(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """``(path, names, line)``: raw records of CSV files whose quoted fields may hold line breaks, with their file's header names.

    A line starts a record when an even number of quotes stands before it in
    its file.  Quotes are counted within each split as it is read, then summed over
    the splits, so many tasks share a large file; only records of several lines
    are shuffled.  The header is the first line.  A quote that is never closed joins all
    lines after it to its record.
    """
    # Row ids depend on how the files were split, so the lines are written once and read from there.
    stored = scratch_path(spark, "csv-lines")
    spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).cast("long").alias("quotes"),
        "value",
    ).mapInArrow(_count_quotes, _COUNTED).write.parquet(f"{stored}/lines")
    lines = spark.read.parquet(f"{stored}/lines")

    # One small row per split; written, so that Spark knows its size when it plans the join.
    heads = lines.where("first AND block = 0").select(
        "path", F.col("row").alias("head_row"),
        F.transform(csv_fields(F.regexp_replace("value", CSV_RETURN, "")), _plain_field).alias("names"),
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = lines.groupBy("path", "block").agg(F.sum("quotes").alias("n"), F.max("even_start").alias("even"), F.max("odd_start").alias("odd"))
    sums = sums.withColumn("within", F.coalesce(F.sum("n").over(earlier), F.lit(0)) % 2 == 1)
    last = F.nullif(F.when(F.col("within"), F.col("odd")).otherwise(F.col("even")), F.lit(-1))
    splits = sums.withColumn("last", last).withColumn("carried", F.last("last", ignorenulls=True).over(earlier))
    splits.join(heads, "path").select("path", "block", "within", "carried", "head_row", "names").write.parquet(f"{stored}/splits")

    up_to = F.col("before") + F.col("within").cast("int")
    placed = lines.join(spark.read.parquet(f"{stored}/splits"), ["path", "block"]).where("row <> head_row").select(
        "path", "names", "block", "row", "value", (up_to % 2 == 0).alias("starts"), ((up_to + F.col("quotes")) % 2 == 0).alias("ends"),
        F.coalesce(F.nullif(F.when(F.col("within"), F.col("odd_start")).otherwise(F.col("even_start")), F.lit(-1)), "carried").alias("start"),
    )
    whole = placed.where("starts AND ends").select("path", "names", F.col("value").alias("line"))
    joined = placed.where("NOT (starts AND ends)").groupBy("path", "start").agg(
        F.any_value("names").alias("names"), F.array_sort(F.collect_list(F.struct("block", "row", "value"))).alias("lines")
    )
    return whole.unionByName(joined.select("path", "names", F.array_join("lines.value", "\n").alias("line")))


# A carriage return at the end of a record belongs to the line break.
CSV_RETURN = r"\r\z"


def _plain_field(field: Column) -> Column:
    """A field's text without its outer quotes and with doubled quotes made single; NULL if nothing is left."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(field.startswith('"') & field.endswith('"'), inner).otherwise(field), F.lit(""))


def read_csv_multiline(spark: SparkSession, paths: list[str] | str, schema: T.StructType) -> Quarantined:
    """CSV files of free text, line breaks within quotes included; ``schema``'s columns are found by header name.

    A record is good when it has as many fields as its file's header.  Text
    is kept as it stands.  An empty field is NULL, as are a value that does not
    fit its column's type and a column that a file lacks.  Rejected records keep
    their whole raw text.  Empty lines are no records.
    """
    records = csv_quoted_records(spark, paths).withColumn("line", F.regexp_replace("line", CSV_RETURN, "")).where("line <> ''")
    staged = parse_once(records, F.transform(csv_fields(F.col("line")), _plain_field), "fields")
    found = _aligned(staged.withColumn("ok", F.size("fields") == F.size("names")), ["path"], schema.fieldNames())
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    return Quarantined(found.good.select("path", *typed), found.rejected)
