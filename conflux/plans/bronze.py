"""Raw-to-bronze loads of the landed feeds, the relational extract and the raw-zone copy.

Every load goes through ``operators.incremental``: new input past the
committed watermark is flattened, appended as its own batch, verified, and
only then recorded in the load log.  Each function below runs one load into
the lake it is given (a fresh one by default) and returns the bronze rows.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conflux.functions.keys import normalize_sku
from conflux.functions.times import parse_iso_instant
from conflux.operators.delimited import SUPPLIER_FIELDS, file_lines, supplier_rows
from conflux.operators.extracts import run_extract
from conflux.operators.flatten import (
    PARTNER_SALE_COLUMNS,
    flatten_competitor_prices,
    flatten_email_events,
    flatten_image_events,
    flatten_shipments,
    flatten_support_records,
)
from conflux.operators.incremental import (
    _exists,
    _table_path,
    batch_id_for,
    file_time_filter,
    get_watermark,
    load_incremental,
    load_log,
    read_bronze,
)
from conflux.plans.support import invoice_rows
from conflux.session import checkpoint_root, job, scratch_dir
from conflux.sources.feeds import PARTNER_SALE, feed_records, one_per_key
from conflux.sources.tables import landed, read_table


def _load_landed(spark: SparkSession, root: str, lake: str | None, source: str, entity: str, transform,
                 formats: list[str] | None = None) -> DataFrame:
    lake = lake or scratch_dir(spark, "lake")
    files = landed(spark, root, source, formats)
    load_incremental(
        spark, lake, source, entity,
        new_rows=lambda wm: files.where(file_time_filter("modified_at", wm)),
        transform=transform, progress_col="modified_at", default_watermark=None,
    )
    out = read_bronze(spark, lake, entity)
    return out if out is not None else transform(files.limit(0))


@job
def bronze_load_email_events(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Hourly email envelopes flattened with bounce, complaint and engagement lifted."""
    return _load_landed(spark, root, lake, "email_events", "email_events",
                        lambda f: flatten_email_events(feed_records(f, "email_events", [])))


@job
def bronze_load_reviews_tickets(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Daily review and ticket envelopes in one support-record table."""
    return _load_landed(spark, root, lake, "reviews_tickets", "support_records",
                        lambda f: flatten_support_records(feed_records(f, "reviews_tickets", [])))


@job
def bronze_load_competitor_prices(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Daily competitor price scrapes, price text and scrape time kept."""
    return _load_landed(spark, root, lake, "competitor_prices", "competitor_prices",
                        lambda f: flatten_competitor_prices(feed_records(f, "competitor_prices", [])))


@job
def bronze_load_image_events(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Hourly image processing events; absent size fields become nulls."""
    return _load_landed(spark, root, lake, "image_events", "image_events",
                        lambda f: flatten_image_events(feed_records(f, "image_events", [])))


def partner_sale_rows(files: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Partner sales, one per non-empty JSON line, tagged with the delivered file format."""
    lines = file_lines(files.select("path", "modified_at", "content")).where(F.trim("line") != "")
    rec = lines.select("path", "modified_at", F.from_json("line", PARTNER_SALE).alias("r"))
    fmt = F.regexp_extract("path", r"\.(parquet|avro)$", 1)
    return rec.select(
        *keep, *[F.col(f"r.{c}").alias(c) for c in PARTNER_SALE_COLUMNS], F.when(fmt != "", fmt).alias("file_format")
    )


@job
def bronze_load_partner_sales(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Partner sales from Parquet and Avro deliveries in one bronze table."""
    return _load_landed(spark, root, lake, "partner_sales", "partner_sales", partner_sale_rows)


def supplier_catalog_rows(files: DataFrame) -> DataFrame:
    """Supplier CSV lines in the ten-column supplier catalog shape, all text; other files give no rows."""
    rows = supplier_rows(files.where("format = 'csv'"))
    return rows.select(
        "supplier_id", *SUPPLIER_FIELDS,
        F.lit(None).cast("string").alias("rrp_gbp"),
        F.lit(None).cast("string").alias("warehouse"),
        F.lit(None).cast("string").alias("updated_date"),
        F.lit("csv").alias("file_format"),
    )


@job
def bronze_load_supplier_catalog(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Supplier drops of every header layout and encoding in one catalog table.

    Every file version of every format moves the file-time watermark, so no
    drop is appended twice.
    """
    return _load_landed(spark, root, lake, "supplier_files", "supplier_catalog", supplier_catalog_rows)


@job
def bronze_load_invoices(spark: SparkSession, root: str, lake: str | None = None, dedupe: bool = False) -> DataFrame:
    """Invoices from JSON envelopes and XML exports in one typed table.

    Each format keeps its own watermark.  New files that do not parse go to a
    quarantine table with their path and reason, in a folder named for the load.
    ``dedupe`` keeps one row per invoice number (the two exports carry the same
    invoices).
    """
    from conflux.operators.markup import well_formed_xml

    lake = lake or scratch_dir(spark, "lake")
    files = landed(spark, root, "erp_invoices")
    probe = F.from_json("content", "struct<count:bigint,_corrupt:string>", {"columnNameOfCorruptRecord": "_corrupt"})
    broken = {
        "json": (probe.isNull() | probe["_corrupt"].isNotNull(), "invalid_json"),
        "xml": (~well_formed_xml(F.col("content"), "Invoice"), "incomplete_xml"),
    }
    for fmt, (bad, reason) in broken.items():
        of_format = files.where(F.col("format") == fmt)
        done = get_watermark(spark, lake, f"erp_invoices/{fmt}", "invoices", None)
        rejected = of_format.where(file_time_filter("modified_at", done) & bad).select(
            "path", "modified_at", "format", F.lit(reason).alias("reason"), F.current_timestamp().alias("quarantined_at")
        )
        rejected.write.mode("overwrite").parquet(f"{lake}/invoices_quarantine/batch_id={batch_id_for(f'erp_invoices/{fmt}', 'invoices', done)}")
        load_incremental(
            spark, lake, f"erp_invoices/{fmt}", "invoices",
            new_rows=lambda wm, f=of_format: f.where(file_time_filter("modified_at", wm)),
            transform=lambda df: invoice_rows(df, keep=[]),
            progress_col="modified_at", default_watermark=None,
        )
    out = read_bronze(spark, lake, "invoices")
    out = out if out is not None else invoice_rows(files.limit(0), keep=[])
    if dedupe:
        out = out.dropDuplicates(["invoice_number"])
    return out


@job
def bronze_load_shipments(spark: SparkSession, root: str, since: str | None = None, lake: str | None = None) -> DataFrame:
    """Shipment snapshots fetched after the last loaded day (``since``, yyyy-MM-dd)."""
    lake = lake or scratch_dir(spark, "lake")
    ships = read_table(spark, root, "shipments")

    def new_rows(wm: str | None) -> DataFrame:
        return ships if wm is None else ships.where(F.col("fetched_on") > F.lit(wm))

    load_incremental(spark, lake, "shipping_api", "shipments", new_rows, flatten_shipments, "fetched_on", since)
    out = read_bronze(spark, lake, "shipments")
    return out if out is not None else flatten_shipments(ships.limit(0))


# ---------------------------------------------------------------- relational extract

# Entities of the relational extract and the column that moves when a row changes.
OLTP_ENTITIES = [
    ("customers", "shop_customers", "updated_at"),
    ("orders", "shop_orders", "updated_at"),
    ("order_items", "order_lines", "created_at"),
    ("payments", "payments", "updated_at"),
]


def _oltp_tables(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, str]]:
    return {entity: (read_table(spark, root, table), cursor) for entity, table, cursor in OLTP_ENTITIES}


@job
def extract_oltp_incremental(spark: SparkSession, root: str, since: dict[str, dt.datetime | str] | None = None,
                             raw: str | None = None, dry_run: bool = False, source: str = "shop_db",
                             full: bool = False) -> DataFrame:
    """Extract the relational tables into the raw zone, past a change cursor where there is one.

    The cursor of an entity is that in ``since``, else the one that an earlier
    run saved under ``raw``; ``full`` takes everything again.  Returns one row
    per entity with its count, date range and new cursor.
    """
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    stats = run_extract(spark, _oltp_tables(spark, root), raw or scratch_dir(spark, "raw"), run, source, since, full, dry_run)
    return stats.select("entity", "rows_extracted", F.to_date("lo").alias("first_date"), F.to_date("hi").alias("last_date"), "new_cursor")


#: Nightly runs to replay: the time up to which changes are visible, and whether everything is taken again.
EXTRACT_RUNS = [
    ("2025-10-01T00:00:00Z", False),
    ("2025-11-01T00:00:00Z", False),
    ("2025-12-15T00:00:00Z", False),
    ("2025-12-15T00:00:00Z", True),
]


@job
def resume_extracts(spark: SparkSession, root: str, raw: str | None = None,
                    runs: list[tuple[str, bool]] | None = None) -> DataFrame:
    """Replays nightly extracts of the relational tables and the catalog, each from the cursors of the one before.

    A run sees the rows changed up to its time and those without a change time.
    Returns one row per run and entity: the cursor used (null when everything
    was taken), the rows taken and the new cursor.
    """
    raw = raw or scratch_dir(spark, "raw")
    catalog = read_table(spark, root, "catalog_products").withColumn("updated_at", parse_iso_instant("updated_at"))
    tables = _oltp_tables(spark, root) | {"products": (catalog, "updated_at")}
    replayed = None
    for number, (until, full) in enumerate(runs or EXTRACT_RUNS, 1):
        visible = {
            entity: (df.where(F.col(cursor).isNull() | (F.col(cursor) <= F.lit(until).cast("timestamp"))), cursor)
            for entity, (df, cursor) in tables.items()
        }
        stats = run_extract(spark, visible, raw, f"night-{number:06d}", "nightly", full=full)
        stats = stats.select(F.lit(number).alias("run_no"), "entity", "since", "rows_extracted", "new_cursor")
        replayed = stats if replayed is None else replayed.unionByName(stats)
    return replayed


RESUME_EXTRACTS_SQL = """
with changes as (
  select 'customers' as entity, updated_at::timestamptz as changed from shop_customers
  union all select 'orders', updated_at::timestamptz from shop_orders
  union all select 'order_items', created_at::timestamptz from order_lines
  union all select 'payments', updated_at::timestamptz from payments
  union all select 'products', try_cast(updated_at as timestamptz) from catalog_products),
runs as (
  select * from (values (1, null, timestamptz '2025-10-01 00:00:00+00'),
                        (2, timestamptz '2025-10-01 00:00:00+00', timestamptz '2025-11-01 00:00:00+00'),
                        (3, timestamptz '2025-11-01 00:00:00+00', timestamptz '2025-12-15 00:00:00+00'),
                        (4, null, timestamptz '2025-12-15 00:00:00+00')) as t(run_no, after, until)),
cursors as (
  select run_no, entity, after, until, max(changed) filter (where changed <= after) as since, max(changed) filter (where changed <= until) as new_cursor
  from runs, changes group by all)
select run_no::int as run_no, entity, since,
       count(c.entity) filter (where changed <= until and (since is null or changed > since) or changed is null and since is null) as rows_extracted,
       new_cursor
from cursors left join changes c using (entity) group by run_no, entity, since, new_cursor
"""


# ---------------------------------------------------------------- raw-zone copy

# Sources whose files land in hourly folders.
HOURLY_SOURCES = ["email_events", "app_logs", "image_events"]
# Content type of a landed file, by suffix.
CONTENT_TYPES = {
    ".json": "application/json", ".xml": "application/xml", ".csv": "text/csv", ".log": "text/plain",
    ".parquet": "application/octet-stream", ".avro": "application/octet-stream",
}

COPY_RESULT = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()), T.StructField("raw_key", T.StringType()),
    T.StructField("content_type", T.StringType()), T.StructField("copied", T.BooleanType()),
    T.StructField("error", T.StringType()),
])


def landing_key(df: DataFrame) -> DataFrame:
    """Adds the Hive-style raw key and the content type of each landed file."""
    name = F.element_at(F.split("path", "/"), -1)
    ts = F.col("modified_at")
    hour = F.when(F.col("source").isin(HOURLY_SOURCES), F.concat(F.lit("hour="), F.date_format(ts, "HH"), F.lit("/"))).otherwise(F.lit(""))
    key = F.concat(
        F.lit("source="), F.col("source"), F.lit("/year="), F.date_format(ts, "yyyy"), F.lit("/month="), F.date_format(ts, "MM"),
        F.lit("/day="), F.date_format(ts, "dd"), F.lit("/"), hour, name,
    )
    suffix = F.lower(F.regexp_extract("path", r"(\.[A-Za-z0-9]+)$", 1))
    ctype = F.element_at(F.create_map(*[x for k, v in CONTENT_TYPES.items() for x in (F.lit(k), F.lit(v))]), suffix)
    return df.withColumn("raw_key", key).withColumn("content_type", ctype)


def shared_uri(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as tasks on other machines must know it.

    A path without a scheme belongs to the cluster's default file system.  On a
    cluster a local folder is refused, unless it lies in the shared checkpoint
    folder: each machine would write to its own disk.
    """

    def qualified(name: str) -> str:
        place = spark._jvm.org.apache.hadoop.fs.Path(name)
        return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()

    uri = qualified(path)
    if uri.startswith("file:"):
        if not spark.sparkContext.master.startswith("local") and not uri.startswith(f"{qualified(checkpoint_root(spark))}/"):
            raise ValueError(f"{path} is a local folder, which the machines of a cluster do not share")
        return "file:///" + uri.removeprefix("file:").lstrip("/")
    return re.sub("^s3[an]:", "s3:", uri)


def _copy_files(raw_root: str):
    def copy(batches):
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(raw_root)
        for pdf in batches:
            copied, errors = [], []
            for key, content, enc in zip(pdf["raw_key"], pdf["content"], pdf["encoding"]):
                try:
                    target = f"{base}/{key}"
                    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    data = content.encode("latin-1" if str(enc).lower() in ("latin-1", "latin1", "iso-8859-1") else "utf-8")
                    with filesystem.open_output_stream(target) as out:
                        out.write(data)
                    copied.append(True)
                    errors.append(None)
                except Exception as exc:  # a failed copy is reported and retried next run
                    copied.append(False)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({
                "path": pdf["path"], "size_bytes": pdf["size_bytes"], "modified_at": pdf["modified_at"],
                "raw_key": pdf["raw_key"], "content_type": pdf["content_type"], "copied": copied, "error": errors,
            })

    return copy


MANIFEST = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])


@job
def land_file_drops(spark: SparkSession, root: str, raw: str | None = None, manifest: DataFrame | None = None) -> DataFrame:
    """Copy newly dropped files unchanged into the raw zone under partitioned keys.

    Files already in the manifest (by path, size and modification time) and
    paths with a ``quarantine`` or ``_metadata`` segment are skipped.  The
    copy runs in the tasks (``mapInPandas``), one file at a time per task;
    only files copied successfully join the manifest, so failures are
    retried on the next run.
    """
    raw = raw or scratch_dir(spark, "raw")
    manifest_path = f"{raw}/_manifest"
    if manifest is None:
        manifest = spark.read.schema(MANIFEST).parquet(manifest_path) if _exists(spark, manifest_path) else spark.createDataFrame([], MANIFEST)
    files = read_table(spark, root, "landed_files")
    skip = F.col("path").rlike(r"(^|/)(quarantine|_metadata)(/|$)")
    new = files.where(~skip).dropDuplicates(["path", "size_bytes", "modified_at"]).join(
        manifest, ["path", "size_bytes", "modified_at"], "left_anti"
    )
    keyed = landing_key(new).select("path", "size_bytes", "modified_at", "raw_key", "content_type", "content", "encoding")
    results = keyed.mapInPandas(_copy_files(shared_uri(spark, raw)), COPY_RESULT)
    run = f"{raw}/_copies/run={uuid.uuid4().hex[:12]}"
    results.write.mode("overwrite").parquet(run)
    done = spark.read.parquet(run)
    done.where(F.col("copied")).select("path", "size_bytes", "modified_at").write.mode("append").parquet(manifest_path)
    return done.select("path", "size_bytes", "modified_at", "raw_key", "content_type")


# ---------------------------------------------------------------- audit


@job
def load_audit(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Loads four feeds into one lake, then checks each bronze table against the load history.

    ``rows_logged`` is what the log says was committed; ``rows_in_table`` is
    what readers see.  Both come from committed batches only.
    """
    from conflux.plans.payments import load_charges

    lake = lake or scratch_dir(spark, "lake")
    load_charges(spark, root, lake)
    bronze_load_shipments(spark, root, lake=lake)
    from conflux.plans.web import bronze_load_web_events

    bronze_load_web_events(spark, root, lake=lake)
    bronze_load_email_events(spark, root, lake=lake)
    log = load_log(spark, lake)
    logged = log.groupBy("source", "entity").agg(
        F.count(F.lit(1)).alias("loads"), F.sum("rows_loaded").alias("rows_logged"), F.max("last_file_ts").alias("last_file_ts")
    )
    # Several sources may feed one table, so rows are counted by batch and credited to the batch's source.
    in_table = spark.createDataFrame([], "entity string, batch_id string, n long")
    for entity in [r["entity"] for r in logged.select("entity").distinct().collect()]:
        if _exists(spark, _table_path(lake, entity)):
            rows = spark.read.parquet(_table_path(lake, entity)).groupBy(F.col("batch_id").cast("string")).count()
            in_table = in_table.unionAll(rows.select(F.lit(entity), "batch_id", "count"))
    batches = log.select("source", "entity", "batch_id").distinct().join(in_table, ["entity", "batch_id"])
    j = logged.join(batches.groupBy("source", "entity").agg(F.sum("n").alias("rows_in_table")), ["source", "entity"], "left")
    return j.select(
        "source", "entity", "loads", "rows_logged", F.coalesce("rows_in_table", F.lit(0)).alias("rows_in_table"), "last_file_ts",
        (F.col("rows_logged") == F.coalesce("rows_in_table", F.lit(0))).alias("consistent"),
    )


# ---------------------------------------------------------------- partner attribution


@job
def attribute_partner_sales(spark: SparkSession, root: str, window_hours: int = 24) -> DataFrame:
    """Each partner sale matched to the nearest earlier order holding the same SKU within the window.

    An as-of join keyed by SKU: sales and (order, SKU) rows are ordered by
    time within (SKU, day), so the best-selling product is spread over its
    days and no sale is paired with every order of its SKU.
    """
    from conflux.operators.asof import asof_join

    rows = partner_sale_rows(landed(spark, root, "partner_sales", distinct=False), keep=["path", "modified_at"])
    sales = one_per_key(rows.where(F.col("sale_id").isNotNull()).select(
        "sale_id", "path", "modified_at", "partner_id", "product_sku", "created_at"), "sale_id")
    sales = sales.select(
        "sale_id", "partner_id", normalize_sku("product_sku").alias("product_sku"),
        parse_iso_instant("created_at").alias("sale_at"),
    )
    lines = read_table(spark, root, "order_lines").select("order_id", normalize_sku("product_sku").alias("product_sku")).where(
        F.col("order_id").isNotNull() & F.col("product_sku").isNotNull()
    ).distinct()
    orders = read_table(spark, root, "shop_orders").select("order_id", F.col("created_at").alias("order_at"))
    cands = lines.join(orders, "order_id")
    m = asof_join(sales, cands, ["product_sku"], "sale_at", "order_at", window_hours * 3600,
                  inclusive=True, right_tiebreak="order_id")
    apart = ((F.unix_micros("sale_at") - F.unix_micros("match.order_at")) / 1_000_000).cast("long")
    return m.select("sale_id", "partner_id", "product_sku", F.col("match.order_id").alias("order_id"),
                    F.when(F.col("match").isNotNull(), apart).alias("seconds_apart"))


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

def _records_sql(source: str, array: str, fields: dict[str, str]) -> str:
    spec = ", ".join(f'"{k}": "{v}"' for k, v in fields.items())
    return f"""select r.* from (select unnest(from_json(content, '{{"{array}": [{{{spec}}}]}}').{array}) as r
               from (select distinct on (path, modified_at) * from landed_files where source = '{source}')
               where json_valid(content))"""


BRONZE_LOAD_EMAIL_EVENTS_SQL = f"""
select message_id, event_type, sent_at, delivered_at, delivery_status, customer_id, order_id, recipient, sender, subject,
       ses_message_id, ses_region, sending_account_id, configuration_set, bounce.bounce_type as bounce_type,
       bounce.bounce_subtype as bounce_subtype, bounce.bounced_at as bounced_at, bounce.status as bounce_status,
       complaint.complaint_type as complaint_type, complaint.complained_at as complained_at,
       complaint.feedback_id as complaint_feedback_id, engagement.clicked as clicked, engagement.opened as opened,
       engagement.unsubscribed as unsubscribed
from ({_records_sql('email_events', 'events', {
    'message_id': 'VARCHAR', 'event_type': 'VARCHAR', 'sent_at': 'VARCHAR', 'delivered_at': 'VARCHAR',
    'delivery_status': 'VARCHAR', 'customer_id': 'BIGINT', 'order_id': 'BIGINT', 'recipient': 'VARCHAR', 'sender': 'VARCHAR',
    'subject': 'VARCHAR', 'ses_message_id': 'VARCHAR', 'ses_region': 'VARCHAR', 'sending_account_id': 'VARCHAR',
    'configuration_set': 'VARCHAR'}).replace('"configuration_set": "VARCHAR"', '"configuration_set": "VARCHAR", "bounce": {"bounce_type": "VARCHAR", "bounce_subtype": "VARCHAR", "bounced_at": "VARCHAR", "status": "VARCHAR"}, "complaint": {"complaint_type": "VARCHAR", "complained_at": "VARCHAR", "feedback_id": "VARCHAR"}, "engagement": {"opened": "BOOLEAN", "clicked": "BOOLEAN", "unsubscribed": "BOOLEAN"}')})
"""

BRONZE_LOAD_COMPETITOR_PRICES_SQL = f"""
select product_sku, product_title, our_price_pence, competitor_id, competitor_name, competitor_domain, competitor_sku,
       price_pence, currency, availability, promo_active, scraped_at, _source as source
from ({_records_sql('competitor_prices', 'records', {
    'product_sku': 'VARCHAR', 'product_title': 'VARCHAR', 'our_price_pence': 'BIGINT', 'competitor_id': 'VARCHAR',
    'competitor_name': 'VARCHAR', 'competitor_domain': 'VARCHAR', 'competitor_sku': 'VARCHAR', 'price_pence': 'VARCHAR',
    'currency': 'VARCHAR', 'availability': 'VARCHAR', 'promo_active': 'BOOLEAN', 'scraped_at': 'VARCHAR', '_source': 'VARCHAR'})})
"""

BRONZE_LOAD_IMAGE_EVENTS_SQL = f"""
select event_id, event_type, event_source, event_time, product_sku, image_format, image_position, colour_space, dpi,
       height_px, width_px, compression_ratio, has_alpha, has_white_background
from ({_records_sql('image_events', 'events', {
    'event_id': 'VARCHAR', 'event_type': 'VARCHAR', 'event_source': 'VARCHAR', 'event_time': 'VARCHAR',
    'product_sku': 'VARCHAR', 'image_format': 'VARCHAR', 'image_position': 'VARCHAR', 'colour_space': 'VARCHAR',
    'dpi': 'BIGINT', 'height_px': 'BIGINT', 'width_px': 'BIGINT', 'compression_ratio': 'DOUBLE', 'has_alpha': 'BOOLEAN',
    'has_white_background': 'BOOLEAN'})})
"""

BRONZE_LOAD_REVIEWS_TICKETS_SQL = f"""
select coalesce(review_id, ticket_id) as record_id, record_type, order_id, customer_id, product_sku, rating,
       case when record_type = 'review' then title else coalesce(subject, title) end as title, body, helpful_votes,
       verified_purchase, status, priority, category, channel, agent_id, created_at, resolved_at, _source as source
from ({_records_sql('reviews_tickets', 'records', {
    'record_type': 'VARCHAR', 'review_id': 'VARCHAR', 'ticket_id': 'VARCHAR', 'order_id': 'BIGINT', 'customer_id': 'BIGINT',
    'product_sku': 'VARCHAR', 'rating': 'INTEGER', 'title': 'VARCHAR', 'subject': 'VARCHAR', 'body': 'VARCHAR',
    'helpful_votes': 'INTEGER', 'verified_purchase': 'BOOLEAN', 'status': 'VARCHAR', 'priority': 'VARCHAR',
    'category': 'VARCHAR', 'channel': 'VARCHAR', 'agent_id': 'VARCHAR', 'created_at': 'VARCHAR', 'resolved_at': 'VARCHAR',
    '_source': 'VARCHAR'})})
"""

BRONZE_LOAD_SHIPMENTS_SQL = """
select shipment_id, order_id, carrier, service, source, created_at, shipped_at, delivered_at, estimated_delivery, label_url,
       shipping_address.city as shipping_city, shipping_address.country as shipping_country
from shipments
"""

BRONZE_LOAD_PARTNER_SALES_SQL = """
with l as (select path, unnest(string_split(content, chr(10))) as line
           from (select distinct on (path, modified_at) * from landed_files where source = 'partner_sales'))
select r.*, nullif(regexp_extract(path, '\\.(parquet|avro)$', 1), '') as file_format
from (select path, from_json(line, '{"partner_id": "VARCHAR", "partner_name": "VARCHAR", "partner_type": "VARCHAR",
        "sale_id": "VARCHAR", "product_sku": "VARCHAR", "sale_amount_gbp": "DOUBLE", "commission_gbp": "DOUBLE",
        "currency": "VARCHAR", "sale_status": "VARCHAR", "channel": "VARCHAR", "customer_email": "VARCHAR",
        "sale_date": "VARCHAR", "created_at": "VARCHAR", "updated_at": "VARCHAR", "click_id": "VARCHAR",
        "campaign_id": "VARCHAR", "is_first_purchase": "BOOLEAN"}') as r
      from l where trim(line) <> '' and json_valid(line))
"""

ATTRIBUTE_PARTNER_SALES_SQL = """
with l as (select path, modified_at, unnest(string_split(content, chr(10))) as line
           from landed_files where source = 'partner_sales'),
     s0 as (select path, modified_at, from_json(line, '{"sale_id": "VARCHAR", "partner_id": "VARCHAR", "product_sku": "VARCHAR",
              "created_at": "VARCHAR"}') as r from l where trim(line) <> '' and json_valid(line)),
     s as (select r.sale_id as sale_id, r.partner_id as partner_id,
                  case when regexp_replace(upper(trim(r.product_sku)), '_OLD$', '') in ('', 'UNKNOWN') then null
                       else regexp_replace(upper(trim(r.product_sku)), '_OLD$', '') end as product_sku,
                  try_cast(r.created_at as timestamptz) as sale_at
           from (select *, row_number() over (partition by r.sale_id order by modified_at desc, path desc) as rn
                 from s0 where r.sale_id is not null) where rn = 1),
     c as (select distinct o.order_id, o.created_at,
                  case when regexp_replace(upper(trim(ol.product_sku)), '_OLD$', '') in ('', 'UNKNOWN') then null
                       else regexp_replace(upper(trim(ol.product_sku)), '_OLD$', '') end as product_sku
           from order_lines ol join shop_orders o on ol.order_id = o.order_id),
     m as (select s.sale_id, c.order_id, c.created_at,
                  row_number() over (partition by s.sale_id order by c.created_at desc, c.order_id) as rn
           from s join c on s.product_sku = c.product_sku
           where c.created_at <= s.sale_at and c.created_at >= s.sale_at - interval 24 hour)
select s.sale_id, s.partner_id, s.product_sku, m.order_id,
       case when m.order_id is not null then (epoch_us(s.sale_at) - epoch_us(m.created_at)) // 1000000 end as seconds_apart
from s left join (select * from m where rn = 1) m using (sale_id)
"""
