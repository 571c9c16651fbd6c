"""DuckDB SQL stating, independently, what the jobs of this package return.

Each constant is a complete DuckDB query over views named as the input
tables.  They are independent restatements used to test the Spark jobs, not
part of the jobs.  Timestamps come out as naive UTC and money as decimals.
"""

from __future__ import annotations

# Basket messages decoded: one row per log position of a basket topic whose
# value is a JSON object with a non-empty string txn_id and an array
# shopping_list.  ``reason`` is null for accepted rows.
_DECODED_CTES = """
pos AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value
  FROM market_messages
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1
), basket AS (
  SELECT *, string_split(topic, '.') AS parts, try(decode(value)) AS raw FROM pos
  WHERE len(string_split(topic, '.')) = 2
    AND string_split(topic, '.')[2] NOT IN ('receiveorder', 'requestorder')
), parsed AS (
  SELECT *, CASE WHEN raw IS NOT NULL AND json_valid(raw) THEN raw END AS js FROM basket
), decoded AS (
  SELECT topic, "partition", "offset", "timestamp", parts[1] AS city, parts[2] AS retail_id, raw,
    CASE
      WHEN js IS NULL OR json_type(js) <> 'OBJECT' THEN 'corrupt'
      WHEN json_type(js, '$.txn_id') IS DISTINCT FROM 'VARCHAR' OR (js->>'$.txn_id') = ''
        OR json_type(js, '$.shopping_list') IS DISTINCT FROM 'ARRAY' THEN 'incomplete'
    END AS reason,
    js
  FROM parsed
), messages AS (
  SELECT topic, "partition", "offset", "timestamp", city, retail_id,
    js->>'$.txn_id' AS txn_id,
    try_cast(js->>'$.date' AS TIMESTAMP) AS date,
    js->>'$.client_id' AS client_id,
    try_cast(js->>'$.total_cost' AS DECIMAL(12,2)) AS total_cost,
    from_json(js->'$.shopping_list',
              '[{"upc":"VARCHAR","description":"VARCHAR","price":"DECIMAL(12,2)","quantity":"BIGINT"}]')
      AS shopping_list
  FROM decoded WHERE reason IS NULL
), transactions AS (
  SELECT txn_id, retail_id, city, "timestamp" AS arrival, date, client_id, total_cost, shopping_list
  FROM messages
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY "timestamp", "partition", "offset") = 1
), lines AS (
  SELECT t.txn_id, t.retail_id, t.client_id, t.date, t.arrival, t.total_cost,
         u.pos - 1 AS line_no, u.line.upc AS upc, u.line.description AS description,
         u.line.price AS price, u.line.quantity AS quantity
  FROM transactions t,
       LATERAL (SELECT unnest(t.shopping_list) AS line,
                       unnest(range(1, len(t.shopping_list) + 1)) AS pos) u
)
"""
_DECODED = "WITH " + _DECODED_CTES

READ_MESSAGES = _DECODED + """
SELECT topic, "partition", "offset", "timestamp", city, retail_id, txn_id, date, client_id,
       total_cost, shopping_list
FROM messages
"""

QUARANTINED_MESSAGES = _DECODED + """
SELECT topic, "partition", "offset", "timestamp", raw, reason FROM decoded WHERE reason IS NOT NULL
"""

TRANSACTIONS = _DECODED + """
SELECT txn_id, retail_id, city, arrival, date, client_id, total_cost, shopping_list
FROM transactions
"""

REDELIVERED_BASKETS = _DECODED + """
SELECT txn_id, arg_min(retail_id, ("timestamp", "partition", "offset")) AS retail_id,
       count(*) AS copies, min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM messages GROUP BY txn_id HAVING count(*) >= 2
"""

BASKET_LINES = _DECODED + """
SELECT txn_id, retail_id, client_id, date, total_cost, line_no, upc, description, price, quantity
FROM lines
UNION ALL
SELECT txn_id, retail_id, client_id, date, total_cost, NULL, NULL, NULL, NULL, NULL
FROM transactions WHERE len(shopping_list) = 0
"""

_TOTALS = """
, totals AS (
  SELECT t.txn_id, t.retail_id, t.total_cost,
         CAST(round(coalesce(sum(CAST(l.quantity * l.price AS DECIMAL(38,2))), 0), 2)
              AS DECIMAL(12,2)) AS computed_total
  FROM transactions t LEFT JOIN lines l USING (txn_id)
  GROUP BY t.txn_id, t.retail_id, t.total_cost
)
"""

BASKET_TOTALS = _DECODED + _TOTALS + """
SELECT txn_id, total_cost, computed_total FROM totals
"""

BASKET_TOTAL_MISMATCHES = _DECODED + _TOTALS + """
SELECT txn_id, retail_id, total_cost, computed_total,
       CAST(total_cost - computed_total AS DECIMAL(13,2)) AS difference
FROM totals WHERE total_cost IS NULL OR total_cost <> computed_total
"""

UNITS_PER_PRODUCT = _DECODED + """
SELECT upc, CAST(sum(quantity) AS BIGINT) AS velocity FROM lines
WHERE upc IS NOT NULL GROUP BY upc
"""

UNITS_PER_DAY_STORE_PRODUCT = _DECODED + """
SELECT CAST(coalesce(date, arrival) AS DATE) AS business_date, retail_id, upc,
       CAST(sum(quantity) AS BIGINT) AS velocity
FROM lines WHERE upc IS NOT NULL GROUP BY 1, 2, 3
"""

LARGEST_BASKET_CLIENT = _DECODED + """
SELECT CAST(1 AS INTEGER) AS rank, client_id, max(total_cost) AS max_total
FROM transactions WHERE client_id IS NOT NULL AND total_cost IS NOT NULL
GROUP BY client_id ORDER BY max_total DESC, client_id LIMIT 1
"""

_GROUPS = """
, groups AS (
  SELECT upc, description, price, CAST(sum(quantity) AS BIGINT) AS units
  FROM lines WHERE upc IS NOT NULL GROUP BY upc, description, price
)
"""

MOST_UNITS_PRODUCT_GROUP = _DECODED + _GROUPS + """
SELECT CAST(1 AS INTEGER) AS rank, upc, description, price, units FROM groups
ORDER BY units DESC, upc, description NULLS FIRST, price NULLS FIRST LIMIT 1
"""

HIGHEST_REVENUE_PRODUCT_GROUP = _DECODED + _GROUPS + """
SELECT CAST(1 AS INTEGER) AS rank, upc, description, price,
       CAST(round(price * units, 2) AS DECIMAL(22,2)) AS revenue
FROM groups WHERE price IS NOT NULL
ORDER BY revenue DESC, upc, description NULLS FIRST, price LIMIT 1
"""

INDICATORS_PER_STORE = _DECODED + """
, clients AS (
  SELECT retail_id, client_id, max(total_cost) AS max_total FROM transactions
  WHERE client_id IS NOT NULL AND total_cost IS NOT NULL GROUP BY 1, 2
), top_client AS (
  SELECT * FROM clients
  QUALIFY row_number() OVER (PARTITION BY retail_id ORDER BY max_total DESC, client_id) = 1
), groups AS (
  SELECT retail_id, upc, description, price, CAST(sum(quantity) AS BIGINT) AS units
  FROM lines WHERE upc IS NOT NULL GROUP BY 1, 2, 3, 4
), best AS (
  SELECT * FROM groups QUALIFY row_number() OVER (
    PARTITION BY retail_id ORDER BY units DESC, upc, description NULLS FIRST, price NULLS FIRST) = 1
), revenue AS (
  SELECT *, CAST(round(price * units, 2) AS DECIMAL(22,2)) AS revenue FROM groups
  WHERE price IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY retail_id ORDER BY round(price * units, 2) DESC, upc, description NULLS FIRST,
    price) = 1
)
SELECT s.retail_id, c.client_id AS top_client_id, c.max_total AS top_client_total,
       b.upc AS best_seller_upc, b.units AS best_seller_units,
       r.upc AS top_revenue_upc, r.revenue AS top_revenue
FROM (SELECT DISTINCT retail_id FROM transactions) s
LEFT JOIN top_client c USING (retail_id)
LEFT JOIN best b USING (retail_id)
LEFT JOIN revenue r USING (retail_id)
"""

WAREHOUSE_REORDER_POINTS = _DECODED + """
, velocity AS (
  SELECT upc, sum(quantity) AS velocity FROM lines WHERE upc IS NOT NULL GROUP BY upc
)
SELECT w.upc, w.lead_time,
       CASE WHEN v.upc IS NOT NULL THEN CAST(w.lead_time * v.velocity AS DOUBLE) ELSE w.rop END AS rop
FROM warehouse_stock w LEFT JOIN velocity v USING (upc)
"""

UNITS_AND_REORDER_POINTS = _DECODED + """
, velocity AS (
  SELECT upc, CAST(sum(quantity) AS BIGINT) AS velocity FROM lines
  WHERE upc IS NOT NULL GROUP BY upc
)
SELECT v.upc, v.velocity, CAST(w.lead_time * v.velocity AS DOUBLE) AS rop
FROM velocity v LEFT JOIN warehouse_stock w USING (upc)
"""

ROUTED_MESSAGES = """
WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset", string_split(topic, '.') AS p FROM market_messages
), kinds AS (
  SELECT topic, "partition", "offset",
    CASE WHEN len(p) = 2 AND p[2] = 'receiveorder' THEN 'receipt'
         WHEN len(p) = 2 AND p[2] = 'requestorder' THEN 'request'
         WHEN len(p) = 3 AND p[3] = 'validtxns' THEN 'valid'
         WHEN len(p) = 2 THEN 'basket' ELSE 'other' END AS kind, p
  FROM pos
), stores AS (
  SELECT topic, "partition", "offset", kind,
    CASE WHEN kind IN ('valid', 'basket') THEN p[1] END AS city,
    CASE WHEN kind IN ('receipt', 'request') THEN p[1]
         WHEN kind IN ('valid', 'basket') THEN p[2] END AS retail_id
  FROM kinds
)
SELECT topic, "partition", "offset", kind, city, retail_id,
  CASE WHEN retail_id IS NOT NULL AND city IS NOT NULL
       THEN city || '.' || retail_id || '.validtxns' END AS valid_topic,
  CASE WHEN retail_id IS NOT NULL THEN retail_id || '.requestorder' END AS request_topic,
  CASE WHEN retail_id IS NOT NULL THEN retail_id || '.receiveorder' END AS receive_topic
FROM stores
"""

_DELIVERIES = """
WITH raw AS (
  SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS txt FROM market_messages
  WHERE string_split(topic, '.')[2] = 'receiveorder'
), js AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS j FROM raw
), good AS (
  SELECT "timestamp", "partition", "offset",
         j->>'$.order_id' AS order_id, j->>'$.retail_id' AS retail_id, j->>'$.upc' AS upc,
         CAST(j->>'$.quantity' AS BIGINT) AS quantity
  FROM js
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.order_id') = 'VARCHAR'
    AND json_type(j, '$.retail_id') = 'VARCHAR' AND json_type(j, '$.upc') = 'VARCHAR'
    AND json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT')
), deliveries AS (
  SELECT * FROM good
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "timestamp", "partition", "offset") = 1
), stock AS (
  SELECT DISTINCT retail_id, upc, stock_level, in_restock FROM stock_levels
), received AS (
  SELECT d.retail_id, d.upc, sum(d.quantity) AS received
  FROM deliveries d JOIN stock s USING (retail_id, upc)
  WHERE d.quantity > 0 GROUP BY 1, 2
)
"""

STOCK_AFTER_DELIVERIES = _DELIVERIES + """
SELECT s.retail_id, s.upc, CAST(s.stock_level + coalesce(r.received, 0) AS BIGINT) AS stock_level,
       CASE WHEN r.received IS NOT NULL THEN false ELSE s.in_restock END AS in_restock,
       CAST(coalesce(r.received, 0) AS BIGINT) AS received
FROM stock s LEFT JOIN received r USING (retail_id, upc)
"""

ITEMS_BELOW_REORDER_POINT = """
SELECT DISTINCT retail_id, upc, stock_level, rop, reorder_quantity AS quantity
FROM stock_levels WHERE stock_level < rop AND NOT in_restock
"""

_RESERVED = """
WITH requests AS (
  SELECT DISTINCT retail_id, upc, reorder_quantity AS quantity FROM stock_levels
  WHERE stock_level < rop AND NOT in_restock
), reserved AS (
  SELECT r.* FROM requests r WHERE r.quantity > 0 AND r.upc IN (SELECT upc FROM warehouse_stock)
), per_upc AS (
  SELECT upc, sum(quantity) AS reserved FROM reserved GROUP BY upc
), after AS (
  SELECT w.upc, CAST(w.stock_level - coalesce(p.reserved, 0) AS BIGINT) AS stock_level,
         CAST(coalesce(p.reserved, 0) AS BIGINT) AS reserved
  FROM warehouse_stock w LEFT JOIN per_upc p USING (upc)
)
"""

WAREHOUSE_AFTER_RESERVATIONS = _RESERVED + "SELECT upc, stock_level, reserved FROM after"

WAREHOUSE_BACKLOG = _RESERVED + """
SELECT upc, stock_level, CAST(-stock_level AS BIGINT) AS backlog FROM after WHERE stock_level < 0
"""

RESERVED_REQUESTS = _RESERVED + "SELECT retail_id, upc, quantity FROM reserved"

DISPATCHED_DELIVERIES = _RESERVED + """
SELECT retail_id || '.receiveorder' AS topic, retail_id, upc, quantity FROM reserved
"""

CATALOG_CATEGORIES = "SELECT DISTINCT category FROM products WHERE category IS NOT NULL"

PRODUCTS_BY_POSITION = """
SELECT product_id, upc, description, category, price, qty, price_per_kg FROM products
"""

TYPED_CUSTOMERS = """
SELECT client_id, name, surname,
  CASE lower(loyalty_card) WHEN 'true' THEN true WHEN 'false' THEN false END AS loyalty_card
FROM shoppers
"""

SHOPPERS_TWICE = """
SELECT client_id, name, surname, loyalty_card FROM shoppers
UNION ALL
SELECT client_id, name, surname, loyalty_card FROM shoppers
"""

_STOCK = "(SELECT DISTINCT * EXCLUDE (updated_at) FROM stock_levels)"

STOCK_SET_TO_100 = f"""
SELECT retail_id, upc, CAST(100 AS BIGINT) AS stock_level, reorder_quantity, rop, in_restock,
       lead_time
FROM {_STOCK}
"""

STOCK_WITHOUT_SOLD_OUT = f"""
SELECT retail_id, upc, stock_level, in_restock FROM {_STOCK}
WHERE NOT coalesce(stock_level = 0 AND in_restock = false, false)
"""

STOCK_WITH_RESET_POLICY = f"""
SELECT retail_id, upc, reorder_quantity AS stock_level, reorder_quantity,
       CAST(reorder_quantity * 0.5 AS DOUBLE) AS rop, false AS in_restock, 1 AS lead_time
FROM {_STOCK}
"""

ALL_INVENTORIES = f"""
SELECT retail_id, upc, stock_level, reorder_quantity, rop, in_restock, lead_time FROM {_STOCK}
"""

FLAT_INVENTORIES = f"""
SELECT retail_id, upc, description, category, price, qty, price_per_kg, stock_level,
       reorder_quantity, rop, in_restock, lead_time
FROM {_STOCK}
"""

STOCK_WITH_CATALOG_FIELDS = f"""
WITH latest AS (
  SELECT upc, arg_max(struct_pack(description, category, price, qty, price_per_kg),
                      (updated_at, product_id)) AS p
  FROM products GROUP BY upc
)
SELECT s.retail_id, s.upc,
  CASE WHEN l.upc IS NOT NULL THEN l.p.description ELSE s.description END AS description,
  CASE WHEN l.upc IS NOT NULL THEN l.p.category ELSE s.category END AS category,
  CASE WHEN l.upc IS NOT NULL THEN l.p.price ELSE s.price END AS price,
  CASE WHEN l.upc IS NOT NULL THEN l.p.qty ELSE s.qty END AS qty,
  CASE WHEN l.upc IS NOT NULL THEN l.p.price_per_kg ELSE s.price_per_kg END AS price_per_kg,
  s.stock_level, s.rop
FROM {_STOCK} s LEFT JOIN latest l USING (upc)
"""

PRODUCTS_WITH_BANDS = """
SELECT p.product_id, p.upc, p.category, b.min_qty, b.max_qty
FROM products p JOIN category_bands b USING (category)
"""

ALL_STORES = "SELECT retail_id, city, name, address, phone FROM stores"

PAGES_WITH_CITY = """
SELECT page_id, path,
  CASE WHEN regexp_extract(path, '^negozi-(.*)\\.htm$', 1) <> ''
       THEN lower(regexp_extract(path, '^negozi-(.*)\\.htm$', 1)) END AS city,
  timezone('UTC', fetched_at) AS fetched_at, html
FROM store_pages
"""

LINKED_CITIES = """
WITH links AS (
  SELECT unnest(regexp_extract_all(html, 'href\\s*=\\s*["'']negozi-([^"''/]*)\\.htm["'']', 1))
    AS slug
  FROM store_pages WHERE path = 'index.htm'
)
SELECT DISTINCT lower(slug) AS city,
       'https://shop.example/negozi/negozi-' || lower(slug) || '.htm' AS url
FROM links WHERE slug <> ''
"""

_ENTITIES = """
WITH bodies AS (
  SELECT capture_id, file_name, entry_index,
         CASE WHEN content_text IS NOT NULL AND json_valid(content_text) THEN content_text END AS j
  FROM captures
), arrays AS (
  SELECT capture_id, file_name, entry_index,
    from_json(j->'$.entities', '[{"id":"BIGINT","description":"VARCHAR","label":"VARCHAR",
      "price":"DECIMAL(12,2)","unitValue":"VARCHAR","unitText":"VARCHAR"}]') AS es
  FROM bodies WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.entities') = 'ARRAY'
), entities AS (
  SELECT capture_id, file_name, entry_index, u.pos - 1 AS entity_pos, u.e.id AS id,
         u.e.description AS description, u.e.label AS label, u.e.price AS price,
         u.e.unitValue AS "unitValue", u.e.unitText AS "unitText"
  FROM arrays, LATERAL (SELECT unnest(es) AS e, unnest(range(1, len(es) + 1)) AS pos) u
), priced AS (
  SELECT *,
    CASE WHEN regexp_matches(label, '^Euro (\\d+),(\\d+) / ([a-z]+)') THEN
      CASE regexp_extract(label, '^Euro (\\d+),(\\d+) / ([a-z]+)', 3)
        WHEN 'pz' THEN NULL
        ELSE CAST(CAST(regexp_extract(label, '^Euro (\\d+),(\\d+) / ([a-z]+)', 1) || '.' ||
                       regexp_extract(label, '^Euro (\\d+),(\\d+) / ([a-z]+)', 2) AS DECIMAL(30,10))
                  * CASE regexp_extract(label, '^Euro (\\d+),(\\d+) / ([a-z]+)', 3)
                      WHEN 'g' THEN 1000 WHEN 'ml' THEN 1000 WHEN 'hg' THEN 10 ELSE 1 END
                  AS DECIMAL(18,4))
      END
    END AS price_per_kg,
    regexp_replace(description, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS clean_description,
    CASE WHEN "unitValue" IS NULL AND "unitText" IS NULL THEN NULL
         ELSE concat_ws(' ', "unitValue", "unitText") END AS qty,
    regexp_replace(file_name, '\\.har$', '') AS category
  FROM entities
)
"""

CAPTURED_ENTITIES = _ENTITIES + """
SELECT capture_id, file_name, entry_index, entity_pos, id, description, label, price,
       "unitValue", "unitText"
FROM entities
"""

ENTITY_UNIT_PRICES = _ENTITIES + "SELECT capture_id, entity_pos, label, price_per_kg FROM priced"

CLEANED_ENTITIES = _ENTITIES + """
SELECT capture_id, entity_pos, id, clean_description AS description, qty, category FROM priced
"""

PRICED_ENTITIES = _ENTITIES + """
SELECT capture_id, entity_pos, id, clean_description AS description, category, price, qty,
       price_per_kg
FROM priced WHERE price_per_kg IS NOT NULL AND price_per_kg <> 0
"""

DEDUPLICATED_PRODUCTS = _ENTITIES + """
, kept AS (
  SELECT * FROM priced WHERE price_per_kg IS NOT NULL AND price_per_kg <> 0 AND id IS NOT NULL
), per_id AS (
  SELECT id,
    arg_max(struct_pack(clean_description, category, price, qty, price_per_kg),
            (file_name, entry_index, capture_id, entity_pos)) AS v,
    min((file_name, entry_index, capture_id, entity_pos)) AS first
  FROM kept GROUP BY id
)
SELECT id AS product_id, CAST(row_number() OVER (ORDER BY first) - 1 AS BIGINT) AS position,
       v.clean_description AS description, v.category, v.price, v.qty, v.price_per_kg
FROM per_id
"""


# The store fold stepped one event per store at a time.  A basket is accepted
# when every line names a stocked item with quantity >= 1 and each item's total
# demand in the basket is covered; an item whose stock ends below its reorder
# point with no order open raises one order.  A delivery of a stocked item with
# quantity > 0 adds stock and clears the open order.
_FOLD = "WITH RECURSIVE " + _DECODED_CTES + """
, d_raw AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
         try(decode(value)) AS txt
  FROM market_messages WHERE string_split(topic, '.')[2] = 'receiveorder'
), d_good AS (
  SELECT "timestamp", "partition", "offset", j->>'$.order_id' AS order_id,
         j->>'$.retail_id' AS retail_id, j->>'$.upc' AS upc,
         CAST(j->>'$.quantity' AS BIGINT) AS quantity
  FROM (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS j FROM d_raw)
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.order_id') = 'VARCHAR'
    AND json_type(j, '$.retail_id') = 'VARCHAR' AND json_type(j, '$.upc') = 'VARCHAR'
    AND json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT')
), deliveries AS (
  SELECT order_id, retail_id, upc, quantity, "timestamp" AS arrival FROM d_good
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "timestamp", "partition", "offset") = 1
), stock AS (
  SELECT DISTINCT retail_id, upc, description, category, price, qty, price_per_kg, stock_level,
         reorder_quantity, rop, in_restock, lead_time
  FROM stock_levels
), init AS MATERIALIZED (
  SELECT retail_id, map_from_entries(list(struct_pack(
           k := upc, v := struct_pack(stock := stock_level, rop := rop, q := reorder_quantity,
                                      flag := in_restock)))) AS items
  FROM stock GROUP BY retail_id
), basket_checks AS (
  SELECT l.txn_id,
         bool_and(coalesce(l.quantity >= 1, false) AND s.upc IS NOT NULL) AS lines_ok
  FROM lines l LEFT JOIN stock s ON s.retail_id = l.retail_id AND s.upc = l.upc
  GROUP BY l.txn_id
), demand AS (
  SELECT txn_id, list(struct_pack(upc := upc, qty := qty)) AS dem
  FROM (SELECT txn_id, upc, CAST(sum(quantity) AS BIGINT) AS qty FROM lines GROUP BY txn_id, upc)
  GROUP BY txn_id
), events AS MATERIALIZED (
  SELECT retail_id, row_number() OVER (PARTITION BY retail_id ORDER BY arrival, kind, id) AS seq,
         kind, id, arrival, valid, dem, upc, quantity
  FROM (
    SELECT t.retail_id, t.arrival, 2 AS kind, t.txn_id AS id,
           coalesce(c.lines_ok, true) AS valid, coalesce(d.dem, []) AS dem,
           NULL::VARCHAR AS upc, NULL::BIGINT AS quantity
    FROM transactions t LEFT JOIN basket_checks c USING (txn_id) LEFT JOIN demand d USING (txn_id)
    WHERE t.retail_id IN (SELECT retail_id FROM init)
    UNION ALL
    SELECT d.retail_id, d.arrival, 1, d.order_id,
           coalesce(d.quantity > 0, false) AND s.upc IS NOT NULL, [], d.upc, d.quantity
    FROM deliveries d LEFT JOIN stock s USING (retail_id, upc)
    WHERE d.retail_id IN (SELECT retail_id FROM init)
  )
), fold(retail_id, seq, kind, id, arrival, items, accepted, raised) AS (
  SELECT retail_id, 0::BIGINT, 0, NULL::VARCHAR, NULL::TIMESTAMP, items, NULL::BOOLEAN,
         []::VARCHAR[]
  FROM init
  UNION ALL
  SELECT r.retail_id, r.seq, r.kind, r.id, r.arrival,
    CASE
      WHEN r.kind = 1 AND r.valid THEN map_concat(r.old, map([r.d_upc], [struct_pack(
        stock := r.old[r.d_upc].stock + r.d_qty, rop := r.old[r.d_upc].rop,
        q := r.old[r.d_upc].q, flag := false)]))
      WHEN r.ok THEN map_concat(r.old, map_from_entries(list_transform(r.dem, lambda d: struct_pack(
        k := d.upc, v := struct_pack(
          stock := r.old[d.upc].stock - d.qty, rop := r.old[d.upc].rop, q := r.old[d.upc].q,
          flag := r.old[d.upc].flag OR r.old[d.upc].stock - d.qty < r.old[d.upc].rop)))))
      ELSE r.old
    END,
    CASE WHEN r.kind = 1 THEN r.valid ELSE r.ok END,
    CASE WHEN r.ok THEN list_transform(list_filter(r.dem, lambda d:
        NOT r.old[d.upc].flag AND r.old[d.upc].stock - d.qty < r.old[d.upc].rop),
      lambda d: d.upc)
    ELSE []::VARCHAR[] END
  FROM (
    SELECT f.retail_id, e.seq, e.kind, e.id, e.arrival, f.items AS old, e.dem, e.valid,
      e.upc AS d_upc, e.quantity AS d_qty,
      e.kind = 2 AND e.valid
        AND coalesce(list_bool_and(list_transform(e.dem, lambda d: f.items[d.upc].stock >= d.qty)),
                     true) AS ok
    FROM fold f JOIN events e ON e.retail_id = f.retail_id AND e.seq = f.seq + 1
  ) r
), decisions AS (
  SELECT id AS txn_id, retail_id, arrival, accepted FROM fold WHERE kind = 2
  UNION ALL
  SELECT txn_id, retail_id, arrival, false FROM transactions
  WHERE retail_id NOT IN (SELECT retail_id FROM init)
), closing AS (
  SELECT retail_id, u.it.key AS upc, u.it.value.stock AS stock_level,
         u.it.value.flag AS in_restock
  FROM (SELECT * FROM fold QUALIFY row_number() OVER (PARTITION BY retail_id ORDER BY seq DESC) = 1) f,
       LATERAL (SELECT unnest(map_entries(f.items)) AS it) u
)
"""

BASKET_DECISIONS = _FOLD + "SELECT txn_id, retail_id, arrival, accepted FROM decisions"

ACCEPTED_BASKETS = _FOLD + """
SELECT t.txn_id, t.retail_id, t.city, t.arrival, t.date, t.client_id, t.total_cost, t.shopping_list
FROM transactions t JOIN decisions d USING (txn_id) WHERE d.accepted
"""

CLOSING_STOCK = _FOLD + """
SELECT s.retail_id, s.upc, c.stock_level, s.reorder_quantity, s.rop, c.in_restock, s.lead_time
FROM stock s JOIN closing c USING (retail_id, upc)
"""

STOCK_BALANCE = _FOLD + """
, sold AS (
  SELECT l.retail_id, l.upc, sum(l.quantity) AS sold
  FROM lines l JOIN decisions d USING (txn_id) WHERE d.accepted GROUP BY 1, 2
), received AS (
  SELECT retail_id, e.upc, sum(e.quantity) AS received
  FROM fold f JOIN events e USING (retail_id, seq) WHERE f.kind = 1 AND f.accepted GROUP BY 1, 2
), ordered AS (
  SELECT retail_id, u.upc, count(*) AS orders
  FROM fold, LATERAL (SELECT unnest(raised) AS upc) u GROUP BY 1, 2
)
SELECT s.retail_id, s.upc, s.stock_level AS opening,
       CAST(coalesce(so.sold, 0) AS BIGINT) AS sold,
       CAST(coalesce(r.received, 0) AS BIGINT) AS received,
       c.stock_level AS closing, CAST(coalesce(o.orders, 0) AS BIGINT) AS orders
FROM stock s JOIN closing c USING (retail_id, upc)
LEFT JOIN sold so USING (retail_id, upc)
LEFT JOIN received r USING (retail_id, upc)
LEFT JOIN ordered o USING (retail_id, upc)
"""


def _uuid_sql(namespace: str, *keys: str) -> str:
    """DuckDB form of the package's repeatable ids: an md5 of the keys, UUID-shaped."""
    digest = f"md5(concat_ws(chr(1), '{namespace}', {', '.join(f'coalesce({k}, chr(2))' for k in keys)}))"
    parts = [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]
    return " || '-' || ".join(f"substr({digest}, {a}, {n})" for a, n in parts)


_RAISED = """
, raised AS (
  SELECT f.retail_id, u.upc, f.id AS txn_id, f.arrival, s.reorder_quantity AS quantity
  FROM fold f, LATERAL (SELECT unnest(f.raised) AS upc) u
  JOIN stock s ON s.retail_id = f.retail_id AND s.upc = u.upc
)
"""

REORDER_REQUESTS = _FOLD + _RAISED + f"""
SELECT {_uuid_sql('reorder', 'retail_id', 'upc', 'txn_id')} AS order_id,
       retail_id, upc, quantity, txn_id, arrival
FROM raised
"""

ORDER_FLOW = _FOLD + _RAISED + f"""
SELECT {_uuid_sql('reorder', 'retail_id', 'upc', 'txn_id')} AS order_id, retail_id, upc, quantity,
       quantity > 0 AND upc IN (SELECT upc FROM warehouse_stock) AS reserved,
       CASE WHEN quantity > 0 AND upc IN (SELECT upc FROM warehouse_stock)
            THEN retail_id || '.receiveorder' END AS topic
FROM raised
"""

ARCHIVED_SALES = _FOLD + """
SELECT CAST(coalesce(t.date, t.arrival) AS DATE) AS business_date, t.txn_id, t.retail_id,
       t.arrival, t.date, t.client_id, t.total_cost, t.shopping_list
FROM transactions t JOIN decisions d USING (txn_id) WHERE d.accepted
"""

VALID_SALES_VELOCITY = _FOLD + """
SELECT l.upc, CAST(sum(l.quantity) AS BIGINT) AS velocity
FROM lines l JOIN decisions d USING (txn_id)
WHERE d.accepted AND l.upc IS NOT NULL GROUP BY l.upc
"""

_DAY_INDICATORS = """
, sales AS (
  SELECT t.*, CAST(coalesce(t.date, t.arrival) AS DATE) AS business_date
  FROM transactions t JOIN decisions d USING (txn_id) WHERE d.accepted
), sale_lines AS (
  SELECT s.business_date, u.line.upc AS upc, u.line.description AS description,
         u.line.price AS price, u.line.quantity AS quantity
  FROM sales s, LATERAL (SELECT unnest(s.shopping_list) AS line) u
), clients AS (
  SELECT business_date, client_id, max(total_cost) AS max_total FROM sales
  WHERE client_id IS NOT NULL AND total_cost IS NOT NULL GROUP BY 1, 2
), top_client AS (
  SELECT * FROM clients
  QUALIFY row_number() OVER (PARTITION BY business_date ORDER BY max_total DESC, client_id) = 1
), groups AS (
  SELECT business_date, upc, description, price, CAST(sum(quantity) AS BIGINT) AS units
  FROM sale_lines WHERE upc IS NOT NULL GROUP BY 1, 2, 3, 4
), best AS (
  SELECT * FROM groups QUALIFY row_number() OVER (PARTITION BY business_date
    ORDER BY units DESC, upc, description NULLS FIRST, price NULLS FIRST) = 1
), revenue AS (
  SELECT *, CAST(round(price * units, 2) AS DECIMAL(22,2)) AS revenue FROM groups
  WHERE price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY business_date
    ORDER BY round(price * units, 2) DESC, upc, description NULLS FIRST, price) = 1
)
"""

CLOSED_DAYS = _FOLD + _DAY_INDICATORS + """
SELECT s.business_date, CAST(s.business_date AS TIMESTAMP) + INTERVAL '23:59:59' AS run_at,
       c.client_id AS top_client_id, c.max_total AS top_client_total,
       b.upc AS best_seller_upc, b.units AS best_seller_units,
       r.upc AS top_revenue_upc, r.revenue AS top_revenue
FROM (SELECT DISTINCT business_date FROM sales) s
LEFT JOIN top_client c USING (business_date)
LEFT JOIN best b USING (business_date)
LEFT JOIN revenue r USING (business_date)
"""

SAVED_STATISTICS = _DECODED + """
, clients AS (
  SELECT client_id, max(total_cost) AS max_total FROM transactions
  WHERE client_id IS NOT NULL AND total_cost IS NOT NULL GROUP BY 1
), groups AS (
  SELECT upc, description, price, CAST(sum(quantity) AS BIGINT) AS units
  FROM lines WHERE upc IS NOT NULL GROUP BY 1, 2, 3
), c AS (SELECT * FROM clients ORDER BY max_total DESC, client_id LIMIT 1
), b AS (SELECT * FROM groups
  ORDER BY units DESC, upc, description NULLS FIRST, price NULLS FIRST LIMIT 1
), r AS (SELECT upc, CAST(round(price * units, 2) AS DECIMAL(22,2)) AS revenue FROM groups
  WHERE price IS NOT NULL
  ORDER BY round(price * units, 2) DESC, upc, description NULLS FIRST, price LIMIT 1
)
SELECT TIMESTAMP '2026-12-08 23:59:59' AS run_at, '1' AS trial_number,
       (SELECT client_id FROM c) AS top_client_id, (SELECT max_total FROM c) AS top_client_total,
       (SELECT upc FROM b) AS best_seller_upc, (SELECT units FROM b) AS best_seller_units,
       (SELECT upc FROM r) AS top_revenue_upc, (SELECT revenue FROM r) AS top_revenue
"""

UNPROCESSED_SALES = _DECODED + """
SELECT txn_id, retail_id, arrival, date, client_id, total_cost, shopping_list FROM transactions
"""

FIRST_STOCK_ITEM = """
WITH stock AS (SELECT DISTINCT * EXCLUDE (updated_at) FROM stock_levels),
first AS (SELECT retail_id, upc FROM stock ORDER BY retail_id, upc LIMIT 1)
SELECT s.retail_id, s.upc, s.description, s.stock_level, s.reorder_quantity, s.rop, s.in_restock,
       s.lead_time
FROM stock s JOIN first USING (retail_id, upc)
"""

FIRST_STORE_STOCK = """
SELECT DISTINCT retail_id, upc, stock_level FROM stock_levels
WHERE retail_id = (SELECT min(retail_id) FROM stock_levels)
"""

STORES_BY_CITY = """
SELECT city, list(struct_pack(retail_id := retail_id, name := name, address := address,
                              phone := phone) ORDER BY retail_id) AS retails
FROM stores GROUP BY city
"""

_EDGE = "'^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$'"

_STORE_BLOCKS = f"""
WITH named AS (
  SELECT lower(regexp_extract(path, '^negozi-(.*)\\.htm$', 1)) AS city, page_id, fetched_at, html
  FROM store_pages
), latest AS (
  SELECT city, arg_max(html, (fetched_at, page_id)) AS html FROM named WHERE city <> ''
  GROUP BY city
), blocks AS (
  SELECT city, unnest(string_split(html, '<strong>')[2:]) AS block FROM latest
), parsed AS (
  SELECT city,
    regexp_replace(split_part(block, '</strong>', 1), {_EDGE}, '', 'g') AS name,
    regexp_replace(regexp_extract(regexp_extract(block, '<a\\b[^\\n]*\\n([^\\n]*)', 1),
                                  '^(.*?)(<br\\s*/?>|$)', 1), {_EDGE}, '', 'g') AS address,
    regexp_replace(regexp_extract(block, 'Telefono:([^\\n]*\\d)', 1), {_EDGE}, '', 'g') AS phone
  FROM blocks
), store_rows AS (
  SELECT DISTINCT city, name, nullif(address, '') AS address, nullif(phone, '') AS phone
  FROM parsed
), linked AS (
  SELECT DISTINCT lower(slug) AS city FROM (
    SELECT unnest(regexp_extract_all(html, 'href\\s*=\\s*["'']negozi-([^"''/]*)\\.htm["'']', 1))
      AS slug
    FROM store_pages WHERE path = 'index.htm') WHERE slug <> ''
), new_stores AS (
  SELECT {_uuid_sql('store', 'city', 'name', 'address', 'phone')} AS retail_id,
         city, name, address, phone
  FROM store_rows
  WHERE lower(city) IN (SELECT city FROM linked)
    AND lower(city) NOT IN (SELECT lower(city) FROM stores)
)
"""

STORE_BLOCKS = _STORE_BLOCKS + "SELECT city, name, address, phone FROM store_rows"

NEW_STORES = _STORE_BLOCKS + "SELECT retail_id, city, name, address, phone FROM new_stores"

STORE_DIRECTORY = _STORE_BLOCKS + """
SELECT retail_id, city, name, address, phone FROM stores
UNION ALL
SELECT retail_id, city, name, address, phone FROM new_stores
"""

REJECTION_REASONS = _FOLD + """
, line_checks AS (
  SELECT l.txn_id, bool_or(s.upc IS NULL) AS unknown_item,
         bool_or(coalesce(l.quantity < 1, true)) AS bad_quantity
  FROM lines l LEFT JOIN stock s ON s.retail_id = l.retail_id AND s.upc = l.upc
  GROUP BY l.txn_id
)
SELECT d.txn_id, d.retail_id, d.arrival,
  CASE WHEN d.retail_id NOT IN (SELECT retail_id FROM stock) THEN 'unknown_store'
       WHEN coalesce(c.unknown_item, false) THEN 'unknown_item'
       WHEN coalesce(c.bad_quantity, false) THEN 'bad_quantity'
       ELSE 'insufficient_stock' END AS reason
FROM decisions d LEFT JOIN line_checks c USING (txn_id)
WHERE NOT d.accepted
"""

ASSEMBLED_BASKETS = _DECODED + """
, catalog AS (
  SELECT upc, arg_max(struct_pack(description, price), (updated_at, product_id)) AS p
  FROM products GROUP BY upc
), priced AS (
  SELECT l.txn_id, l.line_no, l.upc,
    CASE WHEN c.upc IS NOT NULL THEN c.p.description ELSE l.description END AS description,
    CASE WHEN c.upc IS NOT NULL THEN c.p.price ELSE l.price END AS price, l.quantity
  FROM lines l LEFT JOIN catalog c USING (upc)
)
SELECT t.txn_id, t.retail_id, t.date, t.client_id,
  coalesce(list(struct_pack(upc := p.upc, description := p.description, price := p.price,
                            quantity := p.quantity) ORDER BY p.line_no)
           FILTER (WHERE p.txn_id IS NOT NULL), []) AS shopping_list,
  CAST(round(coalesce(sum(CAST(p.quantity * p.price AS DECIMAL(38,2))), 0), 2) AS DECIMAL(12,2))
    AS total_cost
FROM transactions t LEFT JOIN priced p USING (txn_id)
GROUP BY t.txn_id, t.retail_id, t.date, t.client_id
"""

NESTED_INVENTORIES = f"""
SELECT retail_id,
  list(struct_pack(upc := upc, description := description, category := category, price := price,
                   qty := qty, price_per_kg := price_per_kg, stock_level := stock_level,
                   reorder_quantity := reorder_quantity, rop := rop, in_restock := in_restock,
                   lead_time := lead_time)
       ORDER BY upc, description, category, price, qty, price_per_kg, stock_level,
                reorder_quantity, rop, in_restock, lead_time) AS inventory
FROM {_STOCK} GROUP BY retail_id
"""

_VALID_SALES = """, valid AS (
  SELECT t.* FROM transactions t JOIN decisions d USING (txn_id) WHERE d.accepted
)
"""

SPENDING_PER_CUSTOMER = _FOLD + _VALID_SALES + f"""
, purchases AS (SELECT * FROM valid WHERE client_id IS NOT NULL)
, customers AS ({TYPED_CUSTOMERS})
, favourites AS (
  SELECT client_id, retail_id FROM purchases GROUP BY client_id, retail_id
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, retail_id) = 1
)
SELECT i.client_id, any_value(c.loyalty_card), count(p.txn_id), CAST(coalesce(sum(p.total_cost), 0) AS DECIMAL(22,2)),
       max(coalesce(p.date, p.arrival)), any_value(f.retail_id)
FROM (SELECT client_id FROM shoppers UNION SELECT client_id FROM purchases) i
LEFT JOIN customers c USING (client_id) LEFT JOIN purchases p USING (client_id) LEFT JOIN favourites f USING (client_id)
GROUP BY i.client_id
"""

PRODUCTS_BY_REVENUE_CLASS = _FOLD + _VALID_SALES + """
, sold AS (SELECT unnest(shopping_list) AS line FROM valid)
, revenues AS (
  SELECT upc, CAST(coalesce(sum(line.quantity * line.price), 0) AS DECIMAL(22,2)) AS revenue
  FROM (SELECT upc FROM warehouse_stock UNION SELECT line.upc FROM sold) LEFT JOIN sold ON line.upc = upc GROUP BY upc
), ordered AS (
  SELECT *, row_number() OVER w AS position, sum(revenue) OVER w - revenue AS ahead, sum(revenue) OVER () AS total
  FROM revenues WINDOW w AS (ORDER BY revenue DESC, upc)
)
SELECT upc, revenue, position, CASE WHEN total <> 0 THEN (ahead + revenue) / total END,
  CASE WHEN revenue <= 0 THEN 'C' WHEN ahead * 100 < total * 80 THEN 'A' WHEN ahead * 100 < total * 95 THEN 'B' ELSE 'C' END
FROM ordered
"""

_PRICE_PERIODS = """
, sightings AS (
  SELECT product_id, updated_at AS seen, price, false AS captured,
         NULL::VARCHAR AS file_name, NULL::INT AS entry_index, NULL::BIGINT AS capture_id, NULL::INT AS entity_pos
  FROM products
  UNION ALL
  SELECT p.id, c.captured_at, p.price, true, p.file_name, p.entry_index, p.capture_id, p.entity_pos
  FROM priced p JOIN captures c USING (capture_id)
  WHERE p.price_per_kg IS NOT NULL AND p.price_per_kg <> 0 AND p.id IS NOT NULL
), moments AS (
  SELECT * FROM sightings WHERE price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, seen ORDER BY captured DESC, file_name DESC,
                             entry_index DESC, capture_id DESC, entity_pos DESC) = 1
), marked AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY seen) IS DISTINCT FROM price AS starts FROM moments
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY product_id ORDER BY seen) AS period FROM marked
), periods AS (
  SELECT product_id, min(seen) AS valid_from, lead(min(seen)) OVER (PARTITION BY product_id ORDER BY min(seen)) AS valid_to,
         any_value(price) AS price, count(*) AS sightings
  FROM numbered GROUP BY product_id, period
)
"""

PRICE_PERIODS = _ENTITIES + _PRICE_PERIODS + "SELECT product_id, valid_from, valid_to, price, sightings FROM periods"

CHARGED_AND_LISTED = _FOLD + _VALID_SALES + "," + _ENTITIES.replace("WITH", "", 1) + _PRICE_PERIODS + """
, sold AS (SELECT retail_id, coalesce(date, arrival) AS sold_at, unnest(shopping_list) AS line FROM valid)
, listed AS (SELECT upc, arg_max(product_id, (updated_at, product_id)) AS product_id FROM products GROUP BY upc)
, compared AS (
  SELECT s.retail_id, s.line.upc AS upc, s.line.quantity AS quantity, s.line.price AS charged, p.price AS price
  FROM sold s LEFT JOIN (SELECT * FROM listed JOIN periods USING (product_id)) p
    ON p.upc = s.line.upc AND s.sold_at >= p.valid_from AND s.sold_at < coalesce(p.valid_to, TIMESTAMP '9999-01-01')
  WHERE s.line.price IS NOT NULL
)
SELECT retail_id, upc, coalesce(sum(quantity) FILTER (price IS NOT NULL), 0),
  coalesce(sum(quantity * charged) FILTER (price IS NOT NULL), 0), coalesce(sum(quantity * price) FILTER (price IS NOT NULL), 0),
  coalesce(sum(quantity * (charged - price)) FILTER (price IS NOT NULL), 0), coalesce(sum(quantity) FILTER (price IS NULL), 0)
FROM compared GROUP BY retail_id, upc
"""
