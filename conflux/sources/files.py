"""Readers and writers for feeds delivered as files, and the raw zone they land in.

Each reader takes a folder (any Hadoop path) and returns a DataFrame with a
declared schema where the format allows it, plus the source file and its
modification time from the ``_metadata`` column, so incremental loads can
keep only files newer than their watermark.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def with_file_info(df: DataFrame) -> DataFrame:
    """Adds ``file_path`` and ``file_modified_at`` from the hidden ``_metadata`` column."""
    return df.withColumn("file_path", F.col("_metadata.file_path")).withColumn(
        "file_modified_at", F.col("_metadata.file_modification_time")
    )


def filter_new_files(df: DataFrame, watermark: str | dt.datetime | None) -> DataFrame:
    """Rows of files modified strictly after the watermark; whole files are skipped."""
    if watermark is None:
        return df
    return df.where(F.col("_metadata.file_modification_time") > F.lit(watermark).cast("timestamp"))


def scan_json(spark: SparkSession, path: str, schema: T.StructType, glob: str | None = None,
              recursive: bool = True) -> DataFrame:
    """Single-line JSON files (one envelope per line) chosen by a file-name pattern.

    Lines that do not parse keep their text in ``_corrupt_record``.
    """
    full = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
    reader = spark.read.schema(full).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return with_file_info(reader.json(path))


def scan_csv(spark: SparkSession, path: str, columns: list[str], encoding: str = "UTF-8",
             glob: str | None = None, header: bool = True) -> DataFrame:
    """One CSV layout: every column read as text, in the layout's order.

    Call once per layout and encoding; a single read over files with
    different headers would map columns by position.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    reader = spark.read.schema(schema).option("header", str(header).lower()).option("encoding", encoding).option(
        "mode", "PERMISSIVE"
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return with_file_info(reader.csv(path))


def scan_parquet_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Parquet deliveries; nanosecond timestamps arrive as longs rather than failing."""
    reader = spark.read.option("nanosAsLong", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return with_file_info(reader.parquet(path))


def scan_avro(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Avro deliveries (nullable unions read as nullable columns)."""
    reader = spark.read.format(AVRO_FORMAT)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return with_file_info(reader.load(path))


def scan_xml(spark: SparkSession, path: str, row_tag: str, schema: T.StructType) -> DataFrame:
    """One row per ``row_tag`` element of well-formed XML files; an empty element is null."""
    df = spark.read.format("xml").option("rowTag", row_tag).schema(schema).load(path)
    cols = [
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ]
    return with_file_info(df.select(*cols, "_metadata"))


def scan_text_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Plain or gzip-compressed text files, one row per line (``value``)."""
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return with_file_info(reader.text(path))


def scan_gzip_logs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Log batches (gzip or not) mixing JSON objects and plain lines.

    Every line is kept: ``parsed`` holds the JSON fields when the line is a
    JSON object, else null, and ``line`` keeps the text.
    """
    lines = scan_text_lines(spark, path)
    full = T.StructType(schema.fields + [T.StructField("_corrupt", T.StringType())])
    parsed = F.from_json("value", full, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    ok = F.col("value").startswith("{") & parsed.isNotNull() & parsed["_corrupt"].isNull()
    return lines.select(F.col("value").alias("line"), F.when(ok, parsed).alias("parsed"), "file_path", "file_modified_at")


def scan_jdbc(spark: SparkSession, url: str, table: str, cursor: str | None = None, since: str | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """A database table, in full or past a change cursor.

    The cursor filter is a column expression that Spark pushes into the
    database query; with a numeric partition column the read is split into
    ``partitions`` parallel range queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None and lower is not None and upper is not None:
        reader = (
            reader.option("partitionColumn", partition_column).option("lowerBound", lower)
            .option("upperBound", upper).option("numPartitions", partitions)
        )
    df = reader.load()
    if cursor is not None and since is not None:
        df = df.where(F.col(cursor) > F.lit(since).cast("timestamp"))
    return df


def scan_documents(spark: SparkSession, path: str, schema: T.StructType, cursor: str | None = None,
                   since: str | None = None) -> DataFrame:
    """A document collection exported as JSON lines; documents changed after ``since``.

    ``_id`` is read as text, and the cursor (ISO text in the export) is
    parsed before it is compared.
    """
    from conflux.functions.times import parse_iso_instant

    df = with_file_info(spark.read.schema(schema).json(path))
    if "_id" in df.columns:
        df = df.withColumn("_id", F.col("_id").cast("string"))
    if cursor is not None and since is not None:
        df = df.where(parse_iso_instant(cursor) > F.lit(since).cast("timestamp"))
    return df


# ---------------------------------------------------------------- workbooks

_SHEET_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"


def _col_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _read_workbook(data: bytes, sheet: int) -> list[list[str | None]]:
    """Rows of one worksheet as text: shared and inline strings, numbers as written, gaps as None."""
    import io
    import xml.etree.ElementTree as ET
    import zipfile

    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_SHEET_NS}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{_SHEET_NS}t")))
        root = ET.fromstring(z.read(f"xl/worksheets/sheet{sheet}.xml"))
    rows = []
    for row in root.iter(f"{_SHEET_NS}row"):
        cells = {}
        for c in row.iter(f"{_SHEET_NS}c"):
            kind, ref = c.get("t"), c.get("r", "A1")
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{_SHEET_NS}t"))
            else:
                v = c.find(f"{_SHEET_NS}v")
                value = None if v is None else v.text
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            cells[_col_index(ref)] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def scan_excel(spark: SparkSession, path: str, columns: list[str], sheet: int = 1, glob: str = "*.xlsx") -> DataFrame:
    """Workbooks read on the executors: first row is the header, values stay text.

    Files are listed with the ``binaryFile`` source and decoded in
    ``mapInPandas``; each task decodes its own files, so nothing passes the
    driver.  Header names select the columns; a missing header gives nulls.
    """
    out_schema = T.StructType(
        [T.StructField("file_path", T.StringType()), T.StructField("file_modified_at", T.TimestampType()),
         T.StructField("row_no", T.IntegerType())] + [T.StructField(c, T.StringType()) for c in columns]
    )
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)

    def decode(batches):
        for pdf in batches:
            out = []
            for p, mtime, content in zip(pdf["path"], pdf["modificationTime"], pdf["content"]):
                rows = _read_workbook(bytes(content), sheet)
                if not rows:
                    continue
                header = [h.strip() if isinstance(h, str) else h for h in rows[0]]
                pos = {c: header.index(c) if c in header else None for c in columns}
                for i, r in enumerate(rows[1:], start=2):
                    if all(v in (None, "") for v in r):
                        continue
                    rec = {"file_path": p, "file_modified_at": mtime, "row_no": i}
                    for c in columns:
                        j = pos[c]
                        rec[c] = r[j] if j is not None and j < len(r) and r[j] != "" else None
                    out.append(rec)
            yield pd.DataFrame(out, columns=[f.name for f in out_schema.fields])

    return files.select("path", "modificationTime", "content").mapInPandas(decode, out_schema)


# ---------------------------------------------------------------- sinks


def sink_raw(df: DataFrame, root: str, source: str, run_ts: dt.datetime, entity: str | None = None,
             arrival: Column | None = None) -> str:
    """Snappy Parquet under ``source=/year=/month=/day=[/entity=]``, tagged with source and ingest time.

    The arrival date comes from ``arrival`` (default: the run time).  Each run
    writes its own ``batch=`` folder, so two runs on one day never overwrite
    each other.  Returns the folder written.
    """
    day = arrival if arrival is not None else F.lit(run_ts).cast("timestamp")
    tagged = (
        df.withColumn("_source", F.lit(source))
        .withColumn("_ingested_at", F.lit(run_ts).cast("timestamp"))
        .withColumn("year", F.date_format(day, "yyyy"))
        .withColumn("month", F.date_format(day, "MM"))
        .withColumn("day", F.date_format(day, "dd"))
    )
    parts = ["year", "month", "day"]
    if entity is not None:
        tagged = tagged.withColumn("entity", F.lit(entity))
        parts.append("entity")
    target = f"{root}/source={source}/batch={run_ts.strftime('%Y%m%dT%H%M%S%f')}"
    tagged.write.mode("overwrite").option("compression", "snappy").partitionBy(*parts).parquet(target)
    return target


def sink_append(df: DataFrame, path: str) -> None:
    """Append to a Parquet table, creating it on first use; new columns are admitted on read."""
    df.write.mode("append").parquet(path)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``sink_append``, with the union of all batches' columns."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def union_feeds(*frames: DataFrame) -> DataFrame:
    """Any number of frames by column name; columns a frame lacks (nested too) become nulls."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
