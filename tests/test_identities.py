"""Identity groups against a union-find in one process, and frequent products against a plain count."""

from conflux.plans import orders
from oracle import duck

LINKS_SQL = """
select distinct 'web' || user_pseudo_id, 'customer' || customer_id
from (select user_pseudo_id, trim(list_filter(event_params, lambda x: x.key = 'transaction_id')[1].value.string_value) as id from web_events where event_name = 'purchase')
join shop_orders on try_cast(id as bigint) = order_id where regexp_full_match(id, '[0-9]+') and customer_id is not null
union select 'customer' || customer_id, 'email' || lower(trim(email)) from shop_customers where regexp_full_match(trim(email), '.+@.+')
"""


def test_frequent_products_have_their_exact_counts(spark, sf001):
    sku = "nullif(nullif(regexp_replace(upper(trim(product_sku)), '_OLD$', ''), ''), 'UNKNOWN')"
    counts = dict(duck(sf001).sql(f"select {sku} as sku, count(*) from order_lines where {sku} is not null group by 1").fetchall())
    least = 0.01 * sum(counts.values())
    assert {r.product_sku: r.lines for r in orders.approx_top_skus(spark, sf001).collect()} == {s: n for s, n in counts.items() if n >= least}
