"""Product catalog jobs: document extracts, variants, prices, images and suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conflux.functions.keys import normalize_sku, strip
from conflux.functions.money import pounds_text_to_pence, price_text_to_pence
from conflux.functions.times import parse_iso_instant
from conflux.operators.delimited import supplier_rows
from conflux.operators.incremental import batch_id_for
from conflux.plans.orders import catalog_prices
from conflux.session import job, scratch_dir
from conflux.sources.feeds import feed_records, latest_per_key, one_per_key
from conflux.sources.tables import landed, read_table

VARIANTS = T.ArrayType(
    T.StructType([
        T.StructField("colour", T.StringType()),
        T.StructField("sku_variant", T.StringType()),
        T.StructField("price_pence", T.StringType()),
        T.StructField("stock", T.LongType()),
        T.StructField("weight_grams", T.LongType()),
    ])
)
TEXT_ARRAY = T.ArrayType(T.StringType())
# Image formats the storefront accepts, and the minimum side in pixels.
IMAGE_FORMATS = ["jpg", "jpeg", "png", "webp"]
MIN_IMAGE_SIDE = 800


def latest_products(spark: SparkSession, root: str) -> DataFrame:
    """Each product's document from its latest extract."""
    cat = read_table(spark, root, "catalog_products")
    return latest_per_key(cat, ["product_sku"], ["extracted_at", "_id"])


@job
def explode_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per product variant from the serialized variant list (one null row when none)."""
    p = latest_products(spark, root).select(
        "product_sku",
        F.from_json("variants", VARIANTS).alias("v"),
        F.coalesce(F.array_size(F.from_json("images", TEXT_ARRAY)), F.lit(0)).alias("image_count"),
        F.coalesce(F.array_size(F.from_json("tags", TEXT_ARRAY)), F.lit(0)).alias("tag_count"),
    )
    x = p.select("product_sku", "image_count", "tag_count", F.posexplode_outer("v").alias("pos", "e"))
    price = strip(F.col("e.price_pence"))
    return x.select(
        "product_sku",
        (F.col("pos") + 1).cast("int").alias("variant_no"),
        F.col("e.colour").alias("colour"),
        F.col("e.sku_variant").alias("sku_variant"),
        F.when(price.rlike(r"^[0-9]+$"), price.try_cast("long")).alias("price_pence"),
        F.col("e.stock").alias("stock"),
        F.col("e.weight_grams").alias("weight_grams"),
        F.col("image_count").cast("int").alias("image_count"),
        F.col("tag_count").cast("int").alias("tag_count"),
    )


@job
def stock_status(spark: SparkSession, root: str, as_of: str = "2025-12-01T00:00:00Z") -> DataFrame:
    """Out of stock, low stock, new or active per product, from variant stock and age."""
    p = latest_products(spark, root).select("product_sku", F.from_json("variants", VARIANTS).alias("v"), "created_at")
    stock = F.aggregate(F.coalesce("v", F.array().cast(VARIANTS)), F.lit(0).cast("long"),
                        lambda acc, e: acc + F.coalesce(e["stock"], F.lit(0).cast("long")))
    as_of_ts = F.lit(as_of).cast("timestamp")
    # Whole days, truncated toward zero.
    micros = F.unix_micros(as_of_ts) - F.unix_micros(parse_iso_instant("created_at"))
    age = (micros / F.lit(86_400_000_000)).cast("long").cast("int")
    out = p.select("product_sku", stock.alias("stock"), age.alias("age_days"))
    status = (
        F.when(F.col("stock") == 0, "out_of_stock")
        .when(F.col("stock") < 10, "low_stock")
        .when(F.col("age_days") < 14, "new")
        .otherwise("active")
    )
    return out.withColumn("stock_status", status)


UPSERT_FIELDS = [
    "name", "category", "subcategory", "brand", "description", "base_price_pence", "cost_price_pence",
    "status", "rating", "review_count", "updated_at",
]


@job
def upsert_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Successive extracts folded into one current row per product.

    Each field takes its last non-null value in extract order; one hash
    aggregate with ``max_by`` per field does the fold, partial per task.
    """
    cat = read_table(spark, root, "catalog_products")
    order = F.struct("extracted_at", "updated_at", "_id")
    aggs = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f) for f in UPSERT_FIELDS]
    return cat.groupBy("product_sku").agg(*aggs, F.max("extracted_at").alias("extracted_at")).select(
        "product_sku", *UPSERT_FIELDS, "extracted_at"
    )


@job
def price_history(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Idempotent price history keyed by MD5 of SKU, day and price, with the previous price.

    New history ids are inserted into the stored history (ids already there
    are left alone), so reloading the same extracts adds nothing.
    """
    from pyspark.sql import Window

    cat = read_table(spark, root, "catalog_products").select("product_sku", "base_price_pence", "updated_at")
    text = strip("base_price_pence")
    price = price_text_to_pence(text, allow_pound_sign=False)
    rows = cat.select(
        "product_sku", price.alias("price_pence"),
        F.to_date(parse_iso_instant("updated_at")).alias("change_date"),
        parse_iso_instant("updated_at").alias("_ts"),
    ).where(F.col("price_pence").isNotNull() & F.col("change_date").isNotNull())
    hid = F.md5(F.concat_ws(":", "product_sku", F.date_format("change_date", "yyyy-MM-dd"), F.col("price_pence").cast("string")))
    history = rows.withColumn("history_id", hid).groupBy("history_id").agg(
        F.first("product_sku").alias("product_sku"),
        F.first("change_date").alias("change_date"),
        F.first("price_pence").alias("price_pence"),
        F.min("_ts").alias("_first_ts"),
    )
    lake = lake or scratch_dir(spark, "price_history")
    store = f"{lake}/price_history"
    existing = _read_or_none(spark, store)
    new = history if existing is None else history.join(existing.select("history_id"), "history_id", "left_anti")
    new.write.mode("append").parquet(store)
    stored = spark.read.parquet(store)
    w = Window.partitionBy("product_sku").orderBy("_first_ts", "history_id")
    return stored.select(
        "history_id", "product_sku", "change_date", "price_pence",
        F.lag("price_pence").over(w).alias("previous_price_pence"),
    )


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    from conflux.operators.incremental import _exists

    return spark.read.parquet(path) if _exists(spark, path) else None


def quoted_price_to_pence(col) -> "F.Column":
    """Scraped price text: digits are pence, a decimal (optionally after '£') is pounds."""
    return price_text_to_pence(col, allow_pound_sign=True)


@job
def competitor_price_gap(spark: SparkSession, root: str) -> DataFrame:
    """Each competitor price's gap to our catalog price, and whether the scraper quoted ours right."""
    records = feed_records(landed(spark, root, "competitor_prices", distinct=False), "competitor_prices").select(
        "record_id", "path", "modified_at", "competitor_id", "product_sku", "price_pence", "our_price_pence"
    )
    records = one_per_key(records, "record_id")
    recs = records.select(
        "record_id", "competitor_id", normalize_sku("product_sku").alias("product_sku"),
        quoted_price_to_pence("price_pence").alias("their_price_pence"),
        F.col("our_price_pence").alias("_quoted"),
    )
    prices = catalog_prices(spark, root).where(F.col("catalog_price_pence").isNotNull())
    j = recs.join(prices, "product_sku", "left")
    ours = F.col("catalog_price_pence")
    theirs = F.col("their_price_pence")
    return j.select(
        "record_id", "competitor_id", "product_sku", "their_price_pence",
        ours.alias("our_price_pence"),
        F.round((theirs - ours) / ours * 100, 2).alias("gap_pct"),
        (F.col("_quoted") == ours).alias("quoted_matches"),
    )


def image_events(spark: SparkSession, root: str) -> DataFrame:
    """Image processing events, one per event id, with the fields the image checks use."""
    events = feed_records(landed(spark, root, "image_events", distinct=False), "image_events").select(
        "event_id", "path", "modified_at", "product_sku", "image_format", "width_px", "height_px"
    )
    return one_per_key(events, "event_id")


def _image_flags(df: DataFrame) -> DataFrame:
    fmt_ok = F.coalesce(F.lower("image_format").isin(IMAGE_FORMATS), F.lit(False))
    size_ok = (F.coalesce("width_px", F.lit(0)) >= MIN_IMAGE_SIDE) & (F.coalesce("height_px", F.lit(0)) >= MIN_IMAGE_SIDE)
    return df.withColumn("format_ok", fmt_ok).withColumn("size_ok", size_ok).withColumn("is_valid", fmt_ok & size_ok)


@job
def image_checks(spark: SparkSession, root: str) -> DataFrame:
    """Accepted format and minimum 800-pixel sides for each product image event."""
    return _image_flags(image_events(spark, root)).select(
        "event_id", "product_sku", "image_format", "format_ok", "size_ok", "is_valid"
    )


@job
def products_missing_images(spark: SparkSession, root: str) -> DataFrame:
    """Catalog products without a single valid image event."""
    skus = read_table(spark, root, "catalog_products").select("product_sku").distinct()
    per_sku = _image_flags(image_events(spark, root)).groupBy("product_sku").agg(
        F.count(F.lit(1)).alias("image_events"), F.max(F.col("is_valid").cast("int")).alias("_valid")
    )
    j = skus.join(per_sku, "product_sku", "left")
    return j.where(F.coalesce("_valid", F.lit(0)) == 0).select(
        "product_sku", F.coalesce("image_events", F.lit(0).cast("long")).alias("image_events")
    )


def _supplier_files(spark: SparkSession, root: str) -> DataFrame:
    return landed(spark, root, "supplier_files")


def _clean_cost(col) -> "F.Column":
    return F.regexp_replace(F.regexp_replace(strip(col), "^£", ""), ",", "")


@job
def supplier_margin(spark: SparkSession, root: str) -> DataFrame:
    """Each supplier's latest unit cost against our retail price per SKU."""
    rows = supplier_rows(_supplier_files(spark, root))
    cost = _clean_cost("unit_cost_gbp")
    pence = pounds_text_to_pence(cost)
    costs = rows.select(
        "supplier_id", normalize_sku("product_sku").alias("product_sku"), "modified_at",
        F.when(pence > 0, pence).alias("cost_pence"),
    ).where(F.col("cost_pence").isNotNull() & F.col("product_sku").isNotNull())
    per_file = costs.groupBy("supplier_id", "product_sku", "modified_at").agg(F.min("cost_pence").alias("cost_pence"))
    latest = per_file.groupBy("supplier_id", "product_sku").agg(F.max_by("cost_pence", "modified_at").alias("cost_pence"))
    retail = catalog_prices(spark, root).where(F.col("catalog_price_pence").isNotNull())
    j = latest.join(retail, "product_sku")
    r = F.col("catalog_price_pence")
    return j.select(
        "supplier_id", "product_sku", "cost_pence", r.alias("retail_pence"),
        F.round((r - F.col("cost_pence")) / r * 100, 2).alias("margin_pct"),
        (F.col("cost_pence") > r).alias("cost_above_retail"),
    )


# Placeholder words suppliers write where a price or quantity is unknown.
TEXT_PRICES = ["poa", "tbc", "n/a", "free"]


@job
def parse_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Supplier cost and stock text turned into numbers, with a reason for each unusable value."""
    rows = supplier_rows(_supplier_files(spark, root))
    cost_text = _clean_cost("unit_cost_gbp")
    cost_num = F.when(cost_text.rlike(r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), cost_text.try_cast("decimal(30,8)"))
    cost_ok = cost_num.isNotNull() & (cost_num > 0) & (cost_num < 999999)
    cost_reason = (
        F.when(cost_text.isNull() | (cost_text == ""), "missing")
        .when(F.lower(cost_text).isin(TEXT_PRICES), "text")
        .when(cost_ok, "ok")
        .otherwise("invalid")
    )
    stock_text = strip("stock_qty")
    digits = stock_text.rlike(r"^[0-9]+$")
    # Told by the digits: a number too long for any type is as much a placeholder as 999.
    stock_digits = F.regexp_replace(stock_text, "^0+(?=.)", "")
    is_sentinel = (F.length(stock_digits) > 3) | (stock_digits == "999")
    stock_reason = (
        F.when(stock_text.isNull() | (stock_text == ""), "missing")
        .when(digits & is_sentinel, "sentinel")
        .when(digits, "ok")
        .when(F.lower(stock_text) == "many", "text")
        .when(stock_text.rlike(r"^-[0-9]+$"), "sentinel")
        .otherwise("invalid")
    )
    return rows.select(
        "path", "line_no",
        F.when(cost_reason == "ok", F.round(cost_num * 100, 0).cast("long")).alias("cost_pence"),
        cost_reason.alias("cost_reason"),
        F.when(stock_reason == "ok", stock_digits.try_cast("int")).alias("stock_qty"),
        stock_reason.alias("stock_reason"),
    )


@job
def load_catalog_documents(spark: SparkSession, root: str, since: str | None = None, raw: str | None = None,
                           full: bool = False) -> DataFrame:
    """Product documents changed after ``since``, with text times parsed, written to raw storage.

    Without ``since`` the run goes on from the cursor that an earlier run saved
    under ``raw``, or takes everything if there is none or ``full`` is set.
    Rows land under ``products/run=.../arrival_date=...``; a run from the same
    cursor replaces what it wrote before, and only the run's own rows are
    returned.  The new cursor (largest updated_at taken) is saved after the
    write succeeded.
    """
    raw = raw or scratch_dir(spark, "raw")
    saved = None if full or since is not None else _read_or_none(spark, f"{raw}/_cursor/products")
    if saved is not None:
        since = saved.select(F.date_format("cursor", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")).first()[0]
    cat = read_table(spark, root, "catalog_products")
    docs = cat.withColumn("created_at", parse_iso_instant("created_at")).withColumn("updated_at", parse_iso_instant("updated_at"))
    if since is not None:
        docs = docs.where(F.col("updated_at") > F.lit(since).cast("timestamp"))
    out = docs.withColumn("arrival_date", F.current_date())
    path = f"{raw}/products/run={batch_id_for('catalog', 'products', since)}"
    out.write.mode("overwrite").partitionBy("arrival_date").parquet(path)
    written = spark.read.schema(out.schema).parquet(path).drop("arrival_date")
    cursor = written.agg(F.coalesce(F.max("updated_at"), F.lit(since).cast("timestamp")).alias("cursor"))
    cursor.write.mode("overwrite").parquet(f"{raw}/_cursor/products")
    return written.select(*cat.columns)


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

_LATEST_PRODUCTS_SQL = """
select * from (select *, row_number() over (partition by product_sku order by extracted_at desc, _id desc) as rn
               from catalog_products) where rn = 1
"""

_VARIANTS_TYPE = '[{"colour": "VARCHAR", "sku_variant": "VARCHAR", "price_pence": "VARCHAR", "stock": "BIGINT", "weight_grams": "BIGINT"}]'

EXPLODE_CATALOG_SQL = f"""
with p as (select product_sku,
                  case when json_valid(variants) and json_type(variants) = 'ARRAY' then from_json(variants, '{_VARIANTS_TYPE}') end as vs,
                  coalesce(case when json_valid(images) and json_type(images) = 'ARRAY' then json_array_length(images) end, 0) as image_count,
                  coalesce(case when json_valid(tags) and json_type(tags) = 'ARRAY' then json_array_length(tags) end, 0) as tag_count
           from ({_LATEST_PRODUCTS_SQL}))
select product_sku, i::int as variant_no, vs[i].colour as colour, vs[i].sku_variant as sku_variant,
       case when regexp_full_match(trim(vs[i].price_pence), '[0-9]+') then try_cast(trim(vs[i].price_pence) as bigint) end as price_pence,
       vs[i].stock as stock, vs[i].weight_grams as weight_grams, image_count::int as image_count, tag_count::int as tag_count
from p, unnest(case when coalesce(len(vs), 0) > 0 then range(1, len(vs) + 1) else [null] end) as t(i)
"""

STOCK_STATUS_SQL = f"""
with p as (select product_sku,
                  coalesce(list_sum(list_transform(case when json_valid(variants) and json_type(variants) = 'ARRAY'
                                                        then from_json(variants, '{_VARIANTS_TYPE}') end,
                                                   lambda v: coalesce(v.stock, 0))), 0) as stock,
                  trunc(epoch(timestamptz '2025-12-01 00:00:00+00' - try_cast(created_at as timestamptz)) / 86400)::int as age_days
           from ({_LATEST_PRODUCTS_SQL}))
select product_sku, stock::bigint as stock, age_days,
       case when stock = 0 then 'out_of_stock' when stock < 10 then 'low_stock' when age_days < 14 then 'new' else 'active' end
         as stock_status
from p
"""

UPSERT_CATALOG_SQL = """
select product_sku,
""" + ",\n".join(
    f"       arg_max({c}, (extracted_at, updated_at, _id)) filter (where {c} is not null) as {c}"
    for c in ["name", "category", "subcategory", "brand", "description", "base_price_pence", "cost_price_pence", "status",
              "rating", "review_count", "updated_at"]
) + """,
       max(extracted_at) as extracted_at
from catalog_products group by product_sku
"""

_IMAGE_EVENTS_SQL = """
select e.* from (
  select *, row_number() over (partition by e.event_id order by modified_at desc, path desc) as rn
  from (select path, modified_at, unnest(from_json(content, '{"events": [{"event_id": "VARCHAR", "product_sku": "VARCHAR",
          "image_format": "VARCHAR", "width_px": "BIGINT", "height_px": "BIGINT"}]}').events) as e
        from landed_files where source = 'image_events' and json_valid(content))
  where e.event_id is not null) where rn = 1
"""

IMAGE_CHECKS_SQL = f"""
select event_id, product_sku, image_format, coalesce(lower(image_format) in ('jpg', 'jpeg', 'png', 'webp'), false) as format_ok,
       coalesce(width_px, 0) >= 800 and coalesce(height_px, 0) >= 800 as size_ok,
       coalesce(lower(image_format) in ('jpg', 'jpeg', 'png', 'webp'), false)
         and coalesce(width_px, 0) >= 800 and coalesce(height_px, 0) >= 800 as is_valid
from ({_IMAGE_EVENTS_SQL})
"""

PRODUCTS_MISSING_IMAGES_SQL = f"""
with i as (select product_sku, count(*) as n,
                  bool_or(coalesce(lower(image_format) in ('jpg', 'jpeg', 'png', 'webp'), false)
                          and coalesce(width_px, 0) >= 800 and coalesce(height_px, 0) >= 800) as ok
           from ({_IMAGE_EVENTS_SQL}) group by product_sku)
select s.product_sku, coalesce(i.n, 0) as image_events
from (select distinct product_sku from catalog_products) s left join i using (product_sku)
where not coalesce(i.ok, false)
"""

COMPETITOR_PRICE_GAP_SQL = f"""
with r as (select r.* from (
             select *, row_number() over (partition by r.record_id order by modified_at desc, path desc) as rn
             from (select path, modified_at, unnest(from_json(content, '{{"records": [{{"record_id": "VARCHAR",
                     "competitor_id": "VARCHAR", "product_sku": "VARCHAR", "price_pence": "VARCHAR", "our_price_pence": "BIGINT"}}]}}').records) as r
                   from landed_files where source = 'competitor_prices' and json_valid(content))
             where r.record_id is not null) where rn = 1),
     c as (select product_sku, case when regexp_full_match(trim(base_price_pence), '[0-9]+') and try_cast(trim(base_price_pence) as bigint) > 0
                                    then try_cast(trim(base_price_pence) as bigint) end as ours
           from ({_LATEST_PRODUCTS_SQL})),
     x as (select record_id, competitor_id,
                  case when regexp_replace(upper(trim(product_sku)), '_OLD$', '') in ('', 'UNKNOWN') then null
                       else regexp_replace(upper(trim(product_sku)), '_OLD$', '') end as product_sku,
                  case when regexp_full_match(trim(price_pence), '[0-9]+') then try_cast(trim(price_pence) as bigint)
                       when regexp_full_match(regexp_replace(trim(price_pence), '^£', ''), '([0-9]+\\.[0-9]*|\\.[0-9]+)')
                       then round(try_cast(regexp_replace(trim(price_pence), '^£', '') as decimal(30, 8)) * 100, 0)::bigint end
                    as their_price_pence,
                  our_price_pence as quoted from r)
select x.record_id, x.competitor_id, x.product_sku, x.their_price_pence, c.ours as our_price_pence,
       round((x.their_price_pence - c.ours) / c.ours * 100, 2) as gap_pct, x.quoted = c.ours as quoted_matches
from x left join c on x.product_sku = c.product_sku
"""

PRICE_HISTORY_SQL = r"""
with r as (select product_sku,
                  case when regexp_full_match(trim(base_price_pence), '[0-9]+') then try_cast(trim(base_price_pence) as bigint)
                       when regexp_full_match(trim(base_price_pence), '([0-9]+\.[0-9]*|\.[0-9]+)')
                       then round(try_cast(trim(base_price_pence) as decimal(30, 8)) * 100, 0)::bigint end as price,
                  try_cast(updated_at as timestamptz) as ts
           from catalog_products),
     h as (select md5(product_sku || ':' || strftime(ts::date, '%Y-%m-%d') || ':' || price::varchar) as history_id,
                  product_sku, ts::date as change_date, price as price_pence, ts
           from r where price is not null and ts is not null),
     g as (select history_id, first(product_sku) as product_sku, first(change_date) as change_date,
                  first(price_pence) as price_pence, min(ts) as first_ts from h group by history_id)
select history_id, product_sku, change_date, price_pence,
       lag(price_pence) over (partition by product_sku order by first_ts, history_id) as previous_price_pence
from g
"""
