"""Reference SQL for DuckDB, stating independently what each job returns.

The tables are DuckDB views named like the stored tables (``bronze_orders``, ``item_catalog``,
``catalog_files``, ``order_messages``). JSON checks use DuckDB's own JSON functions, so these
queries do not share the Spark code's parsing. Sums are cast to BIGINT and instants compared
as epoch values, so results do not depend on the DuckDB time zone.
"""

# Valid bronze rows: payment present, items present, item_count = number of items, and every
# item a JSON object whose quantity is a JSON integer in [0, 2^31).
VALID_PREDICATE = """(payment_method IS NOT NULL AND items IS NOT NULL AND item_count = len(items)
    AND coalesce(list_bool_and(list_transform(items, lambda x:
          CASE WHEN json_valid(x) AND json_type(x) = 'OBJECT'
               THEN coalesce(json_type(x, '$.quantity') IN ('BIGINT', 'UBIGINT')
                             AND try_cast(json_extract_string(x, '$.quantity') AS INTEGER) >= 0, false)
               ELSE false END)), true))"""

VALID_ORDERS = f"""
valid AS (
  SELECT * FROM bronze_orders WHERE {VALID_PREDICATE}
)"""

# One row per line of a valid row, with its 1-based position.
ORDER_LINES = VALID_ORDERS + """,
raw_lines AS (
  SELECT event_id, order_id, city, user_id, unnest(items) AS x, generate_subscripts(items, 1) AS line_no
  FROM valid
),
lines AS (
  SELECT event_id, order_id, city, user_id, CAST(line_no AS INTEGER) AS line_no,
         json_extract_string(x, '$.item_id') AS item_id,
         CAST(json_extract_string(x, '$.quantity') AS INTEGER) AS quantity,
         CASE WHEN json_type(x, '$.line_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(x, '$.line_total') AS DOUBLE) END AS line_total
  FROM raw_lines
)"""

# Per-row sums over the items of valid rows.
LINE_TOTAL = ("coalesce(list_sum(list_transform(items, lambda x: CASE WHEN json_type(x, '$.line_total') IN "
              "('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(x, '$.line_total') AS DOUBLE) END)), 0)")
UNITS = "coalesce(list_sum(list_transform(items, lambda x: CAST(json_extract_string(x, '$.quantity') AS BIGINT))), 0)"

# The 5-minute series over valid rows.
SERIES = VALID_ORDERS + """,
series AS (
  SELECT to_timestamp(floor(epoch(event_time) / 300) * 300) AS time, count(*)::BIGINT AS order_count
  FROM valid WHERE event_time IS NOT NULL GROUP BY 1
)"""

REVENUE_PER_CITY_DAY = "WITH " + VALID_ORDERS + f"""
SELECT city, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*)::BIGINT AS orders,
       sum(len(items))::BIGINT AS lines, sum({LINE_TOTAL})::DOUBLE AS revenue
FROM valid WHERE event_time IS NOT NULL GROUP BY 1, 2"""

REVENUE_PER_CATEGORY = "WITH " + ORDER_LINES + """
SELECT c.category, count(*)::BIGINT AS lines, sum(l.quantity)::BIGINT AS units, sum(l.line_total)::DOUBLE AS revenue
FROM lines l JOIN item_catalog c ON l.item_id = c.item_id GROUP BY c.category"""

TOP_ITEMS_PER_CITY = "WITH " + ORDER_LINES + """,
per_item AS (
  SELECT city, item_id, count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS units
  FROM lines WHERE item_id IS NOT NULL GROUP BY city, item_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY lines DESC, item_id ASC) AS rank FROM per_item
)
SELECT city, CAST(rank AS INTEGER) AS rank, item_id, lines, units FROM ranked WHERE rank <= 5"""

HOURLY_DEMAND_BY_CITY = "WITH " + VALID_ORDERS + f"""
SELECT city, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour, count(*)::BIGINT AS orders,
       sum(len(items))::BIGINT AS lines, sum({UNITS})::BIGINT AS units
FROM valid WHERE event_time IS NOT NULL GROUP BY 1, 2"""

LOCAL_HOUR_DEMAND = "WITH " + VALID_ORDERS + """
SELECT CAST(hour(timezone('Asia/Kolkata', event_time)) AS INTEGER) AS local_hour, count(*)::BIGINT AS orders
FROM valid WHERE event_time IS NOT NULL GROUP BY 1"""

APPROX_DISTINCT_USERS_PER_CITY = "WITH " + VALID_ORDERS + """
SELECT city, count(*)::BIGINT AS orders, count(DISTINCT user_id)::BIGINT AS users FROM valid GROUP BY city"""

APPROX_ORDER_AMOUNT_QUANTILES = "WITH " + VALID_ORDERS + """
SELECT city, count(*)::BIGINT AS orders,
       CAST(quantile_disc(order_amount, 0.5) AS INTEGER) AS p50,
       CAST(quantile_disc(order_amount, 0.9) AS INTEGER) AS p90,
       CAST(quantile_disc(order_amount, 0.99) AS INTEGER) AS p99
FROM valid WHERE order_amount IS NOT NULL GROUP BY city"""

PAYMENT_PLATFORM_MIX = "WITH " + VALID_ORDERS + """
SELECT payment_method, platform, count(*)::BIGINT AS orders,
       count(*) / sum(count(*)) OVER () AS share
FROM valid GROUP BY payment_method, platform"""

USER_ORDER_STATS = "WITH " + VALID_ORDERS + f"""
SELECT user_id, count(*)::BIGINT AS orders, sum(len(items))::BIGINT AS lines, sum({UNITS})::BIGINT AS units,
       sum(order_amount)::BIGINT AS spend, min(event_time) AS first_time, max(event_time) AS last_time
FROM valid WHERE user_id IS NOT NULL GROUP BY user_id"""

BASKET_SIZE_DISTRIBUTION = "WITH " + VALID_ORDERS + """
SELECT item_count, count(*)::BIGINT AS orders, avg(order_amount)::DOUBLE AS avg_amount
FROM valid GROUP BY item_count"""

ORDER_LINES_ROWS = "WITH " + ORDER_LINES + """
SELECT event_id, order_id, city, line_no, item_id, quantity, line_total FROM lines"""

LINES_WITH_CATALOG = "WITH " + ORDER_LINES + """
SELECT l.event_id, l.order_id, l.city, l.line_no, l.item_id, l.quantity, l.line_total, c.category, c.price
FROM lines l JOIN item_catalog c ON l.item_id = c.item_id"""

LINES_PER_CITY_CATEGORY = "WITH " + ORDER_LINES + """
SELECT l.city, c.category, count(*)::BIGINT AS line_count
FROM lines l JOIN item_catalog c ON l.item_id = c.item_id GROUP BY l.city, c.category"""

LINES_PER_CATEGORY = "WITH " + ORDER_LINES + """
SELECT c.category, count(*)::BIGINT AS item_order_count
FROM lines l JOIN item_catalog c ON l.item_id = c.item_id GROUP BY c.category"""

LINES_PER_CITY = "WITH " + ORDER_LINES + """
SELECT city, count(*)::BIGINT AS count_per_city FROM lines GROUP BY city"""

UNKNOWN_ITEMS_REPORT = "WITH " + ORDER_LINES + """
SELECT item_id, count(*)::BIGINT AS lines, count(DISTINCT order_id)::BIGINT AS orders
FROM lines WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM item_catalog WHERE item_id IS NOT NULL)
GROUP BY item_id"""

_RECENT = "event_time >= TIMESTAMPTZ '2025-10-26 10:00:00+00'"

RECENT_ORDERS = "WITH " + VALID_ORDERS + f"""
SELECT event_id, order_id, city, event_time FROM valid WHERE {_RECENT}"""

RECENT_ORDERS_PER_CITY = "WITH " + VALID_ORDERS + f"""
SELECT city, count(order_id)::BIGINT AS total_orders FROM valid WHERE {_RECENT} GROUP BY city"""

REGISTER_SQL_TABLES = "WITH " + VALID_ORDERS + """
SELECT 'items' AS table_name, (SELECT count(*) FROM item_catalog)::BIGINT AS row_count
UNION ALL SELECT 'orders_silver', (SELECT count(*) FROM valid)::BIGINT"""

LATE_ARRIVAL_REPORT = """
WITH lagged AS (
  SELECT event_time, (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS lag FROM bronze_orders
),
bucketed AS (
  SELECT CASE WHEN event_time IS NULL THEN 'unknown' WHEN lag < 0 THEN 'negative'
              WHEN lag < 10 THEN 'under_10s' WHEN lag < 600 THEN 'under_10m' WHEN lag < 3600 THEN 'under_1h'
              WHEN lag < 86400 THEN 'under_1d' ELSE 'over_1d' END AS bucket, lag
  FROM lagged
)
SELECT bucket, count(*)::BIGINT AS rows, max(lag)::DOUBLE AS max_lag_seconds FROM bucketed GROUP BY bucket"""

DUPLICATE_MESSAGE_REPORT = """
SELECT topic, count(*)::BIGINT AS records, count(*) FILTER (WHERE value IS NULL)::BIGINT AS tombstones,
       count(DISTINCT value)::BIGINT AS distinct_values,
       (count(*) - count(*) FILTER (WHERE value IS NULL) - count(DISTINCT value))::BIGINT AS duplicates
FROM order_messages GROUP BY topic"""

ORDER_ID_REUSE_REPORT = """
SELECT order_id, count(DISTINCT event_id)::BIGINT AS events, count(*)::BIGINT AS rows,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM bronze_orders WHERE order_id IS NOT NULL AND event_id IS NOT NULL
GROUP BY order_id HAVING count(DISTINCT event_id) >= 2"""

DEMAND_WINDOWS = "WITH " + SERIES + """
SELECT time AS window_start, time + INTERVAL 5 MINUTE AS window_end, order_count FROM series"""

DEMAND_SERIES = "WITH " + SERIES + """
SELECT time, order_count FROM series"""

DEMAND_SERIES_TWICE = "WITH " + SERIES + """
SELECT time, order_count FROM series UNION ALL SELECT time, order_count FROM series"""

ZONE_DEMAND_SERIES = "WITH " + VALID_ORDERS + """
SELECT city, zone, to_timestamp(floor(epoch(event_time) / 300) * 300) AS time, count(*)::BIGINT AS order_count
FROM valid WHERE event_time IS NOT NULL GROUP BY 1, 2, 3"""

LATEST_WINDOWS = "WITH " + SERIES + """,
last6 AS (SELECT * FROM series ORDER BY time DESC LIMIT 6)
SELECT CAST(row_number() OVER (ORDER BY time) AS INTEGER) AS pos, time, order_count FROM last6"""

GOLD_PREVIEW = "WITH " + SERIES + """,
first200 AS (SELECT * FROM series ORDER BY time LIMIT 200)
SELECT CAST(row_number() OVER (ORDER BY time) AS INTEGER) AS pos, time, order_count FROM first200"""

TRAINING_SEQUENCES = "WITH " + SERIES + """,
framed AS (
  SELECT time, list(order_count::DOUBLE) OVER (ORDER BY time ROWS BETWEEN CURRENT ROW AND 8 FOLLOWING) AS pts
  FROM series
)
SELECT time, pts[1:6] AS x, pts[7:9] AS y FROM framed WHERE len(pts) = 9"""

TRAINING_SEQUENCES_GAP_FILLED = "WITH " + SERIES + """,
bounds AS (SELECT min(time) AS lo, max(time) AS hi FROM series),
grid AS (SELECT unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS time FROM bounds),
filled AS (SELECT g.time, coalesce(s.order_count, 0) AS order_count FROM grid g LEFT JOIN series s ON g.time = s.time),
framed AS (
  SELECT time, list(order_count::DOUBLE) OVER (ORDER BY time ROWS BETWEEN CURRENT ROW AND 8 FOLLOWING) AS pts
  FROM filled
)
SELECT time, pts[1:6] AS x, pts[7:9] AS y FROM framed WHERE len(pts) = 9"""

LSTM_SCORE = TRAINING_SEQUENCES.replace("SELECT time, pts[1:6] AS x, pts[7:9] AS y FROM framed",
                                        "SELECT time, pts[1:6] AS x, pts[7:9] AS y, [1.0, 2.0, 3.0] AS prediction FROM framed")

LSTM_LOSS = "WITH " + SERIES + """,
framed AS (
  SELECT list(order_count::DOUBLE) OVER (ORDER BY time ROWS BETWEEN CURRENT ROW AND 8 FOLLOWING) AS pts FROM series
),
samples AS (SELECT pts FROM framed WHERE len(pts) = 9)
SELECT count(*)::BIGINT AS samples,
       avg(((pts[7] - 1) ^ 2 + (pts[8] - 2) ^ 2 + (pts[9] - 3) ^ 2) / 3)::DOUBLE AS loss
FROM samples"""

SILVER_FLAGS = """
SELECT event_id, ingest_time, item_count, payment_method,
       CAST(len(items) AS INTEGER) AS check_count,
       CASE WHEN items IS NULL THEN NULL
            WHEN list_bool_or(list_transform(items, lambda x: CASE WHEN json_valid(x) AND json_type(x) = 'OBJECT'
                 AND json_type(x, '$.quantity') IN ('BIGINT', 'UBIGINT')
                 THEN try_cast(json_extract_string(x, '$.quantity') AS INTEGER) < 0 ELSE false END)) THEN true
            WHEN list_bool_or(list_transform(items, lambda x: NOT (json_valid(x) AND json_type(x) = 'OBJECT'
                 AND json_type(x, '$.quantity') IN ('BIGINT', 'UBIGINT')
                 AND try_cast(json_extract_string(x, '$.quantity') AS INTEGER) IS NOT NULL))) THEN NULL
            ELSE false END AS has_negative_qty,
       payment_method IS NULL AS missing_payment_method
FROM bronze_orders"""

CHECK_ORDER_AMOUNT = "WITH " + VALID_ORDERS + """
SELECT event_id, order_id, order_amount,
       coalesce(list_sum(list_transform(items, lambda x: CAST(json_extract_string(x, '$.line_total') AS DOUBLE))), 0)::DOUBLE AS line_sum,
       order_amount <> coalesce(list_sum(list_transform(items, lambda x: CAST(json_extract_string(x, '$.line_total') AS DOUBLE))), 0) AS amount_mismatch
FROM valid"""

DEDUP_SILVER_ORDERS = "WITH " + VALID_ORDERS + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) AS r FROM valid WHERE event_id IS NOT NULL)
SELECT event_id, order_id, city, event_time, ingest_time, order_amount FROM ranked WHERE r = 1"""

_H = "CAST(('0x' || substr(md5({k} || ':{s}'), 1, 8)) AS BIGINT) / 4294967296.0"

STAMP_PROCESSED_TIME = f"""
SELECT event_id, order_id, event_time,
       to_timestamp((epoch_us(event_time) + (60 + floor({_H.format(k='event_id', s='processed')} * 60)) * 1000000) / 1e6) AS order_processed_time
FROM bronze_orders"""

RESTAMP_ARRIVAL_TIME_EPOCH = f"""
SELECT event_id, epoch(TIMESTAMPTZ '2025-10-27 00:00:00+00') + floor({_H.format(k='event_id', s='arrival')} * 60) * 60 AS event_epoch
FROM bronze_orders"""

LOCAL_EVENT_TIME = """
SELECT event_id, event_time, timezone('Asia/Kolkata', event_time) AS local_time FROM bronze_orders"""

READ_TABLE_SNAPSHOT = "SELECT * FROM bronze_orders"

READ_ORDER_MESSAGES = """
SELECT msg_offset, msg_partition, msg_key, msg_time, value FROM order_messages WHERE topic = 'orders.placed'"""

_MSG = "decode(value)"
_OBJ = f"(value IS NOT NULL AND json_valid({_MSG}) AND json_type({_MSG}) = 'OBJECT')"
_ISO_Z = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$'"
_ISO_SPACE = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$'"


def _text(field: str) -> str:
    return (f"CASE WHEN {_OBJ} AND json_type({_MSG}, '$.{field}') = 'VARCHAR' "
            f"THEN json_extract_string({_MSG}, '$.{field}') END")


def _int(field: str) -> str:
    return (f"CASE WHEN {_OBJ} AND json_type({_MSG}, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN try_cast(json_extract_string({_MSG}, '$.{field}') AS INTEGER) END")


def _instant(field: str, space_form: bool) -> str:
    t = _text(field)
    space = f"WHEN regexp_matches({t}, {_ISO_SPACE}) THEN try_cast({t} || 'Z' AS TIMESTAMPTZ) " if space_form else ""
    return f"CASE WHEN regexp_matches({t}, {_ISO_Z}) THEN try_cast({t} AS TIMESTAMPTZ) {space}END"


PARSE_EVENT_TIME = f"""
SELECT msg_offset, {_text('event_time')} AS event_time_text, {_instant('event_time', True)} AS event_time
FROM order_messages WHERE topic = 'orders.placed' AND {_OBJ}"""

CONFORM_PROCESSED_CONTRACT = f"""
SELECT msg_offset, {_text('event_id')} AS event_id, {_text('event_type')} AS event_type,
       {_instant('event_time', False)} AS event_time, {_instant('ingestion_time', False)} AS ingestion_time,
       {_text('source_system')} AS source_system, {_text('order_id')} AS order_id,
       {_text('processing_status')} AS processing_status, {_int('processing_time_seconds')} AS processing_time_seconds
FROM order_messages WHERE topic = 'orders.processed'"""

CONFORM_DELIVERED_CONTRACT = f"""
SELECT msg_offset, {_text('event_id')} AS event_id, {_text('event_type')} AS event_type,
       {_instant('event_time', False)} AS event_time, {_instant('ingestion_time', False)} AS ingestion_time,
       {_text('source_system')} AS source_system, {_text('order_id')} AS order_id,
       {_text('delivery_status')} AS delivery_status, {_int('delivery_time_minutes')} AS delivery_time_minutes
FROM order_messages WHERE topic = 'orders.delivered'"""

PLACED = f"""
placed AS (
  SELECT msg_offset, {_text('order_id')} AS order_id, {_text('city')} AS city,
         {_instant('event_time', True)} AS event_time
  FROM order_messages WHERE topic = 'orders.placed'
),
status AS (
  SELECT topic, msg_offset, {_text('order_id')} AS order_id, {_instant('event_time', False)} AS event_time,
         upper(CASE WHEN topic = 'orders.processed' THEN {_text('processing_status')}
                    ELSE {_text('delivery_status')} END) AS status
  FROM order_messages WHERE topic IN ('orders.processed', 'orders.delivered') AND {_OBJ}
)"""

FULFILMENT_LATENCY_PER_ORDER = "WITH " + PLACED + """,
orders AS (SELECT order_id, min(event_time) AS placed_time FROM placed WHERE order_id IS NOT NULL GROUP BY order_id),
p AS (SELECT order_id, min(event_time) AS t FROM status WHERE topic = 'orders.processed' AND status = 'PROCESSED' GROUP BY order_id),
d AS (SELECT order_id, min(event_time) AS t FROM status WHERE topic = 'orders.delivered' AND status = 'DELIVERED' GROUP BY order_id)
SELECT o.order_id, o.placed_time, p.t AS processed_time, d.t AS delivered_time,
       (epoch_us(p.t) - epoch_us(o.placed_time)) / 1e6 AS processing_seconds,
       (epoch_us(d.t) - epoch_us(o.placed_time)) / 6e7 AS delivery_minutes
FROM orders o LEFT JOIN p ON o.order_id = p.order_id LEFT JOIN d ON o.order_id = d.order_id"""

PLACED_PROCESSED_PAIRS = "WITH " + PLACED + """
SELECT a.order_id, a.city, a.event_time AS placed_time, b.event_time AS processed_time,
       b.status AS processing_status, b.msg_offset AS processed_offset
FROM placed a JOIN status b ON b.topic = 'orders.processed' AND a.order_id = b.order_id
 AND b.event_time >= a.event_time AND b.event_time <= a.event_time + INTERVAL 1 HOUR"""

ORDER_STATUS = "WITH " + PLACED + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC NULLS LAST, msg_offset DESC) AS r,
         count(*) OVER (PARTITION BY order_id) AS events
  FROM status WHERE order_id IS NOT NULL
)
SELECT order_id, status, event_time AS status_time, topic AS source_topic, events::BIGINT AS events
FROM ranked WHERE r = 1"""

_CAT_OBJ = "(json_valid(o) AND json_type(o) = 'OBJECT')"
_CAT_FIELDS = (f"CASE WHEN {_CAT_OBJ} AND json_type(o, '$.item_id') = 'VARCHAR' THEN json_extract_string(o, '$.item_id') END AS item_id, "
               f"CASE WHEN {_CAT_OBJ} AND json_type(o, '$.category') = 'VARCHAR' THEN json_extract_string(o, '$.category') END AS category, "
               f"CASE WHEN {_CAT_OBJ} AND json_type(o, '$.price') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(o, '$.price') AS INTEGER) END AS price")

CATALOG_ROWS = f"""
catalog_rows AS (
  SELECT file_name, CAST(pos AS INTEGER) AS pos, {_CAT_FIELDS}
  FROM (SELECT file_name, unnest(json_extract(content, '$[*]')) AS o,
               generate_subscripts(json_extract(content, '$[*]'), 1) AS pos
        FROM catalog_files WHERE NOT ends_with(file_name, '.jsonl'))
  UNION ALL
  SELECT file_name, CAST(pos AS INTEGER) AS pos, {_CAT_FIELDS}
  FROM (SELECT file_name, unnest(string_split(content, chr(10))) AS o,
               generate_subscripts(string_split(content, chr(10)), 1) AS pos
        FROM catalog_files WHERE ends_with(file_name, '.jsonl'))
  WHERE length(trim(o)) > 0
)"""

READ_CATALOG_JSON = "WITH " + CATALOG_ROWS + " SELECT * FROM catalog_rows"

CATALOG_PUBLISH = "WITH " + CATALOG_ROWS + """
SELECT item_id, category, price FROM catalog_rows WHERE file_name = 'catalog_snapshot.json'"""

CATALOG_PRICE_CHANGES = "WITH " + CATALOG_ROWS + """
SELECT c.item_id, c.price AS old_price, s.price AS new_price,
       (s.price - c.price)::DOUBLE / c.price * 100 AS pct_change
FROM item_catalog c JOIN catalog_rows s ON s.file_name = 'catalog_snapshot.json' AND c.item_id = s.item_id
WHERE c.price IS NOT NULL AND s.price IS NOT NULL AND c.price <> s.price"""

CATALOG_MERGE = "WITH " + CATALOG_ROWS + """,
last_line AS (
  SELECT r.item_id, r.category, r.price FROM catalog_rows r
  JOIN (SELECT item_id, max(pos) AS pos FROM catalog_rows WHERE file_name = 'catalog_snapshot.jsonl'
        AND item_id IS NOT NULL GROUP BY item_id) m ON r.item_id = m.item_id AND r.pos = m.pos
  WHERE r.file_name = 'catalog_snapshot.jsonl'
)
SELECT coalesce(c.item_id, s.item_id) AS item_id, c.item_name,
       CASE WHEN s.item_id IS NOT NULL THEN s.category ELSE c.category END AS category,
       CASE WHEN s.item_id IS NOT NULL THEN s.price ELSE c.price END AS price,
       CASE WHEN c.item_id IS NOT NULL AND s.item_id IS NOT NULL THEN
              CASE WHEN c.category IS NOT DISTINCT FROM s.category AND c.price IS NOT DISTINCT FROM s.price
                   THEN 'unchanged' ELSE 'updated' END
            WHEN s.item_id IS NOT NULL THEN 'inserted' ELSE 'kept' END AS change
FROM item_catalog c FULL OUTER JOIN last_line s ON c.item_id = s.item_id"""

DEDUP_EVENTS_COUNT = """
SELECT count(DISTINCT event_id)::BIGINT AS n FROM bronze_orders WHERE event_id IS NOT NULL"""

# Placed-order messages decoded and validated in SQL, then lines per category through the catalog.
LINES_PER_CATEGORY_FROM_MESSAGES = f"""
WITH decoded AS (
  SELECT {_text('payment_method')} AS payment_method, {_int('item_count')} AS item_count,
         CASE WHEN {_OBJ} AND json_type({_MSG}, '$.items') = 'ARRAY'
              THEN CAST(json_extract({_MSG}, '$.items') AS JSON[]) END AS items
  FROM order_messages WHERE topic = 'orders.placed'
),
valid AS (
  SELECT items FROM decoded
  WHERE payment_method IS NOT NULL AND items IS NOT NULL AND item_count = len(items)
    AND coalesce(list_bool_and(list_transform(items, lambda x:
          CASE WHEN json_type(x) = 'OBJECT'
               THEN coalesce(json_type(x, '$.quantity') IN ('BIGINT', 'UBIGINT')
                             AND try_cast(json_extract_string(x, '$.quantity') AS INTEGER) >= 0, false)
               ELSE false END)), true)
),
lines AS (SELECT json_extract_string(unnest(items), '$.item_id') AS item_id FROM valid)
SELECT c.category, count(*)::BIGINT AS item_order_count
FROM lines l JOIN item_catalog c ON l.item_id = c.item_id GROUP BY c.category"""


def _money(expr: str) -> str:
    return (f"CASE WHEN json_type({expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN "
            f"try_cast(round(try_cast(json_extract_string({expr}, '$') AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) END")


# The partner-order contract's scalar columns (the nested products are checked in Spark tests).
CONFORM_PLACED_SCALARS = f"""
SELECT msg_offset, {_text('event_id')} AS event_id, {_text('event_type')} AS event_type,
       {_instant('event_time', False)} AS event_time, {_instant('ingestion_time', False)} AS ingestion_time,
       {_text('source_system')} AS source_system, {_text('order_id')} AS order_id,
       {_text('customer_id')} AS customer_id, {_text('city')} AS city, {_text('store_id')} AS store_id,
       {_text('payment_method')} AS payment_method, {_text('order_channel')} AS order_channel,
       CASE WHEN {_OBJ} THEN {_money("json_extract(" + _MSG + ", '$.total_amount')")} END AS total_amount,
       CASE WHEN {_OBJ} THEN {_money("json_extract(" + _MSG + ", '$.discount_amount')")} END AS discount_amount,
       CASE WHEN {_OBJ} THEN len(CAST(json_extract({_MSG}, '$.order_items') AS JSON[])) END AS n_items
FROM order_messages WHERE topic = 'orders.placed.v2'"""

FAULT_SUMMARY_DAILY = f"""
WITH flagged AS (
  SELECT ingest_time, coalesce({VALID_PREDICATE}, false) AS ok,
         order_amount <> coalesce(list_sum(list_transform(items, lambda x:
             CASE WHEN json_valid(x) AND json_type(x, '$.line_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN CAST(json_extract_string(x, '$.line_total') AS DOUBLE) END)), 0) AS wrong
  FROM bronze_orders
)
SELECT CAST(timezone('UTC', ingest_time) AS DATE) AS ingest_date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE ok)::BIGINT AS valid, count(*) FILTER (WHERE NOT ok)::BIGINT AS invalid,
       count(*) FILTER (WHERE ok AND wrong)::BIGINT AS amount_mismatch
FROM flagged GROUP BY 1"""

STAMP_DELIVERED_TIME = f"""
WITH p AS (
  SELECT event_id, event_time,
         epoch_us(event_time) + (60 + floor({_H.format(k='event_id', s='processed')} * 60)) * 1000000 AS p_us
  FROM bronze_orders
)
SELECT event_id, event_time, to_timestamp(p_us / 1e6) AS order_processed_time,
       to_timestamp((p_us + (600 + floor({_H.format(k='event_id', s='delivered')} * 300)) * 1000000) / 1e6) AS delivered_time
FROM p"""

_QTY_OK = ("(json_valid(x) AND json_type(x) = 'OBJECT' AND json_type(x, '$.quantity') IN ('BIGINT', 'UBIGINT') "
           "AND try_cast(json_extract_string(x, '$.quantity') AS INTEGER) IS NOT NULL)")

QUARANTINE_INVALID_ORDERS = f"""
WITH tagged AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN item_count IS NULL OR (items IS NOT NULL AND item_count <> len(items)) THEN 'count_mismatch' END,
      CASE WHEN items IS NULL THEN 'missing_items' END,
      CASE WHEN payment_method IS NULL THEN 'missing_payment' END,
      CASE WHEN coalesce(list_bool_or(list_transform(items, lambda x: CASE WHEN {_QTY_OK}
           THEN try_cast(json_extract_string(x, '$.quantity') AS INTEGER) < 0 ELSE false END)), false)
           THEN 'negative_quantity' END,
      CASE WHEN coalesce(list_bool_or(list_transform(items, lambda x: NOT {_QTY_OK})), false)
           THEN 'unknown_quantity' END], lambda r: r IS NOT NULL)) AS reasons
  FROM bronze_orders
)
SELECT * FROM tagged WHERE len(reasons) > 0"""

ORDER_FUNNEL_DAILY = "WITH " + PLACED + """,
orders AS (
  SELECT order_id, min(event_time) AS placed_time FROM placed WHERE order_id IS NOT NULL GROUP BY order_id
  HAVING min(event_time) IS NOT NULL
),
flags AS (
  SELECT order_id,
         max(CASE WHEN topic = 'orders.processed' AND status = 'PROCESSED' THEN 1 ELSE 0 END) AS processed,
         max(CASE WHEN topic = 'orders.processed' AND status = 'FAILED' THEN 1 ELSE 0 END) AS failed,
         max(CASE WHEN topic = 'orders.delivered' AND status = 'DELIVERED' THEN 1 ELSE 0 END) AS delivered,
         max(CASE WHEN topic = 'orders.delivered' AND status = 'CANCELLED' THEN 1 ELSE 0 END) AS cancelled,
         max(CASE WHEN topic = 'orders.delivered' AND status = 'RETURNED' THEN 1 ELSE 0 END) AS returned
  FROM status WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT CAST(timezone('UTC', o.placed_time) AS DATE) AS day, count(*)::BIGINT AS placed,
       coalesce(sum(f.processed), 0)::BIGINT AS processed, coalesce(sum(f.failed), 0)::BIGINT AS failed,
       coalesce(sum(f.delivered), 0)::BIGINT AS delivered, coalesce(sum(f.cancelled), 0)::BIGINT AS cancelled,
       coalesce(sum(f.returned), 0)::BIGINT AS returned
FROM orders o LEFT JOIN flags f ON o.order_id = f.order_id GROUP BY 1"""

COMPACT_BRONZE_TABLE = "SELECT *, CAST(timezone('UTC', ingest_time) AS DATE) AS ingest_date FROM bronze_orders"

GOLD_REFRESH_FROM_SILVER = "WITH " + ORDER_LINES + """
SELECT 'city' AS gold, city, NULL AS category, NULL::TIMESTAMPTZ AS time, count(*)::BIGINT AS value FROM lines GROUP BY city
UNION ALL
SELECT 'category', NULL, c.category, NULL, count(*) FROM lines l JOIN item_catalog c ON l.item_id = c.item_id GROUP BY c.category
UNION ALL
SELECT 'demand', NULL, NULL, to_timestamp(floor(epoch(event_time) / 300) * 300), count(*)
FROM valid WHERE event_time IS NOT NULL GROUP BY 4"""

ITEMS_BOUGHT_TOGETHER = "WITH " + ORDER_LINES + """,
bought AS (SELECT DISTINCT order_id, item_id FROM lines WHERE order_id IS NOT NULL AND item_id IS NOT NULL),
single AS (SELECT item_id, count(*) AS n FROM bought GROUP BY item_id),
pairs AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*)::BIGINT AS n
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.item_id < b.item_id GROUP BY 1, 2
)
SELECT item_a, item_b, p.n AS orders_together, a.n::BIGINT AS orders_a, b.n::BIGINT AS orders_b,
       p.n * (SELECT count(DISTINCT order_id) FROM bought)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN single a ON a.item_id = item_a JOIN single b ON b.item_id = item_b"""

USER_RETENTION_WEEKLY = "WITH " + VALID_ORDERS + """,
weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) AS week
  FROM valid WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, count(*)::BIGINT AS users,
       any_value(cohort_users)::BIGINT AS cohort_users, count(*)::DOUBLE / any_value(cohort_users) AS share
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2"""

ZONE_DEMAND_GAP_FILLED = "WITH " + VALID_ORDERS + """,
series AS (
  SELECT city, zone, floor(epoch(event_time) / 300)::BIGINT AS w, count(*) AS n
  FROM valid WHERE event_time IS NOT NULL GROUP BY ALL
),
grid AS (SELECT city, zone, unnest(range(min(w), max(w) + 1)) AS w FROM series GROUP BY city, zone),
filled AS (
  SELECT g.city, g.zone, g.w, coalesce(s.n, 0)::DOUBLE AS n
  FROM grid g LEFT JOIN series s ON g.w = s.w AND g.city IS NOT DISTINCT FROM s.city AND g.zone IS NOT DISTINCT FROM s.zone
),
framed AS (
  SELECT city, zone, w, list(n) OVER (PARTITION BY city, zone ORDER BY w ROWS BETWEEN CURRENT ROW AND 8 FOLLOWING) AS pts FROM filled
)
SELECT city, zone, to_timestamp(w * 300) AS time, pts[1:6] AS x, pts[7:9] AS y FROM framed WHERE len(pts) = 9"""

# The level at an instant counts the trips that started up to it and haven't ended. It peaks where a
# trip starts, or at the window's own start.
PEAK_DELIVERIES_PER_CITY = f"""WITH
events AS (
  SELECT topic, {_text('order_id')} AS order_id, {_instant('event_time', True)} AS moment, {_text('city')} AS city,
         upper({_text('processing_status')}) AS status
  FROM order_messages WHERE {_OBJ} AND topic IN ('orders.placed', 'orders.processed', 'orders.delivered')
),
placed AS (
  SELECT order_id, city FROM events WHERE topic = 'orders.placed' AND order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY moment NULLS LAST, city NULLS LAST) = 1
),
trips AS (
  SELECT any_value(p.city) AS city, epoch_us(min(moment) FILTER (topic = 'orders.processed' AND status = 'PROCESSED')) AS s,
         epoch_us(min(moment) FILTER (topic = 'orders.delivered')) AS e
  FROM events JOIN placed p USING (order_id) GROUP BY order_id HAVING s < e
),
changes AS (
  SELECT city, s AS moment, 1 AS up, 0 AS down FROM trips UNION ALL SELECT city, e, 0, 1 FROM trips
),
levels AS (
  SELECT city, moment, sum(sum(up) - sum(down)) OVER (PARTITION BY city ORDER BY moment) AS level, sum(up) AS up, sum(down) AS down
  FROM changes GROUP BY city, moment
),
known AS (
  SELECT *, moment // 300000000 AS w, level - up + down AS before FROM levels
)
SELECT city, to_timestamp(w * 300) AS time, sum(up)::BIGINT AS started, sum(down)::BIGINT AS ended,
       greatest(max(level), CASE WHEN min(moment) > w * 300000000 THEN arg_min(before, moment) END)::BIGINT AS peak
FROM known GROUP BY city, w"""

CITY_REPORT_HISTORY = "WITH " + VALID_ORDERS + """,
bounds AS (
  SELECT ceil(epoch_us(min(ingest_time)) / 3e8)::BIGINT AS lo, ceil(epoch_us(max(ingest_time)) / 3e8)::BIGINT AS hi FROM bronze_orders
),
runs AS (
  SELECT city, order_id, unnest(range(greatest(lo, ceil(epoch_us(ingest_time) / 3e8)::BIGINT),
                                      least(hi, floor((epoch_us(event_time) + 7200000000) / 3e8)::BIGINT) + 1)) AS run
  FROM valid, bounds WHERE event_time IS NOT NULL
)
SELECT to_timestamp(run * 300) AS run_time, city, count(order_id)::BIGINT AS total_orders FROM runs GROUP BY run, city"""

DEMAND_FEATURES = "WITH " + VALID_ORDERS + """,
series AS (
  SELECT city, floor(epoch(event_time) / 300)::BIGINT AS w, count(*)::BIGINT AS n FROM valid WHERE event_time IS NOT NULL GROUP BY ALL
),
grid AS (SELECT city, unnest(range(min(w), max(w) + 1)) AS w, max(w) AS last, min(w) AS first FROM series GROUP BY city),
filled AS (
  SELECT g.*, coalesce(s.n, 0) AS n FROM grid g LEFT JOIN series s ON g.w = s.w AND g.city IS NOT DISTINCT FROM s.city
)
SELECT city, to_timestamp(w * 300) AS time, n AS orders,
       CASE WHEN w - 5 >= first THEN sum(n) OVER (PARTITION BY city ORDER BY w RANGE BETWEEN 5 PRECEDING AND CURRENT ROW) END::BIGINT AS last_30_min,
       sum(n) OVER (PARTITION BY city ORDER BY w RANGE BETWEEN 288 PRECEDING AND 288 PRECEDING)::BIGINT AS day_before,
       sum(n) OVER (PARTITION BY city ORDER BY w RANGE BETWEEN 2016 PRECEDING AND 2016 PRECEDING)::BIGINT AS week_before,
       ((w * 300 + 19800) // 3600 % 24)::INTEGER AS local_hour, (((w * 300 + 19800) // 86400 + 3) % 7 + 1)::INTEGER AS local_weekday,
       CASE WHEN w + 3 <= last THEN sum(n) OVER (PARTITION BY city ORDER BY w RANGE BETWEEN 1 FOLLOWING AND 3 FOLLOWING) END::BIGINT AS next_15_min
FROM filled"""

ITEM_DEMAND_FORECAST = "WITH " + VALID_ORDERS + """,
once AS (
  SELECT DISTINCT * EXCLUDE (ingest_time), CAST(timezone('UTC', event_time) AS DATE) AS date FROM valid WHERE event_time IS NOT NULL
),
recent AS (SELECT city, date, unnest(items) AS x, (SELECT max(date) FROM once) AS last FROM once),
lines AS (
  SELECT city, date, last, json_extract_string(x, '$.item_id') AS item_id, json_extract_string(x, '$.quantity')::BIGINT AS n
  FROM recent WHERE date > last - 28
),
items AS (SELECT DISTINCT city, item_id, last FROM lines WHERE item_id IS NOT NULL),
days AS (SELECT city, item_id, last + unnest(range(1, 8))::INTEGER AS day FROM items)
SELECT d.city, d.item_id, d.day, coalesce(sum(l.n), 0)::DOUBLE / 4 AS expected_units
FROM days d LEFT JOIN lines l ON d.item_id = l.item_id AND d.city IS NOT DISTINCT FROM l.city AND isodow(d.day) = isodow(l.date)
GROUP BY ALL"""

STUCK_ORDERS = f"""WITH
events AS (
  SELECT topic, {_text('order_id')} AS order_id, {_instant('event_time', True)} AS moment, upper({_text('processing_status')}) AS status
  FROM order_messages WHERE {_OBJ}
),
orders AS (
  SELECT order_id, min(moment) FILTER (topic = 'orders.placed') AS placed, min(moment) FILTER (topic = 'orders.processed') AS processed,
         min(moment) FILTER (topic = 'orders.processed' AND status = 'PROCESSED') AS ready, min(moment) FILTER (topic = 'orders.delivered') AS delivered
  FROM events WHERE order_id IS NOT NULL GROUP BY order_id
),
stages AS (
  SELECT order_id, 'processing' AS stage, placed + INTERVAL 1 HOUR AS due_time, processed AS done_time FROM orders
  UNION ALL SELECT order_id, 'delivery', ready + INTERVAL 1 HOUR, delivered FROM orders
)
SELECT * FROM stages WHERE due_time < coalesce(done_time, (SELECT max(msg_time) FROM order_messages))"""

MESSAGE_SCHEMA_REPORT = f"""WITH
found AS (
  SELECT DISTINCT m.msg_offset, m.topic, m.msg_time, regexp_replace(replace(substr(t.fullkey, 3), '"', ''), '\\[[0-9]+\\]', '[]', 'g') AS path,
         CASE t.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer'
                     WHEN 'DOUBLE' THEN 'number' ELSE lower(t.type) END AS type
  FROM (SELECT msg_offset, topic, msg_time, {_MSG} AS message FROM order_messages WHERE {_OBJ}) m, json_tree(m.message) t
  WHERE t.fullkey <> '$'
)
SELECT topic, path, type, count(*) AS records, min(msg_time) AS first_time, max(msg_time) AS last_time FROM found GROUP BY ALL"""
