"""Reference SQL for the batch queries, written for DuckDB over the topic tables.

Each constant states what a query returns in plain SQL over views named
after the tables (``feed_messages``, ``text_lines``, ...).  The SQL is a
specification for tests: it may use sorts, unpartitioned windows and
brute-force joins that the Spark jobs deliberately avoid.
"""

# Words of every non-null line, split as the word-count application splits.
_WORDS = """
WITH lines AS (
  SELECT "offset", text, regexp_replace(lower(text), '[^A-Za-z0-9_]+$', '') AS stripped
  FROM text_lines WHERE text IS NOT NULL
), lists AS (
  SELECT "offset",
         CASE WHEN text <> '' AND stripped = '' THEN []::VARCHAR[]
              ELSE string_split_regex(stripped, '[^A-Za-z0-9_]+') END AS ws
  FROM lines
), occurrences AS (
  SELECT "offset", unnest(ws) AS word, unnest(range(len(ws))) AS position FROM lists
)
"""

WORD_COUNT_SQL = _WORDS + "SELECT word, count(*) AS count FROM occurrences GROUP BY word"

WORD_COUNT_CHANGELOG_SQL = _WORDS + """
SELECT "offset", CAST(position AS INTEGER) AS position, word,
       row_number() OVER (PARTITION BY word ORDER BY "offset", position) AS count
FROM occurrences
"""

TOP_WORDS_SQL = _WORDS + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count FROM occurrences GROUP BY word)
ORDER BY count DESC, word LIMIT 100
"""

PRODUCTS_PER_USER_SQL = """
SELECT key, sum(len(products)) AS product_count FROM user_orders
WHERE key IS NOT NULL GROUP BY key HAVING sum(len(products)) > 0
"""

PRODUCTS_BY_FIRST_LETTER_SQL = """
SELECT lower(substring(key, 1, 1)) AS letter, sum(len(products)) AS product_count FROM user_orders
WHERE key IS NOT NULL GROUP BY 1 HAVING sum(len(products)) > 0
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH basket AS (
  SELECT DISTINCT order_id, product FROM (SELECT order_id, unnest(products) AS product FROM user_orders) WHERE product IS NOT NULL
), pairs AS (
  SELECT a.product, b.product AS other_product, count(*) AS order_count
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product <> b.product GROUP BY 1, 2
)
SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY order_count DESC, other_product) AS INTEGER) AS rank,
       other_product, order_count
FROM pairs QUALIFY rank <= 10
"""

_WINDOW_START = "to_timestamp(floor(epoch_us(ts) / 10000000) * 10)"

PRODUCTS_PER_USER_10S_SQL = f"""
SELECT key, {_WINDOW_START} AS window_start, {_WINDOW_START} + INTERVAL 10 SECOND AS window_end,
       sum(len(products)) AS product_count
FROM user_orders WHERE key IS NOT NULL GROUP BY 1, 2, 3 HAVING sum(len(products)) > 0
"""

WINDOWED_COUNTS_WITH_GRACE_SQL = f"""
WITH timed AS (
  SELECT *, max(ts) OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM user_orders
)
SELECT key, {_WINDOW_START} AS window_start, {_WINDOW_START} + INTERVAL 10 SECOND AS window_end,
       sum(len(products)) AS product_count
FROM timed
WHERE key IS NOT NULL
  AND (stream_time IS NULL OR {_WINDOW_START} + INTERVAL 10 SECOND + INTERVAL 86390 SECOND > stream_time)
GROUP BY 1, 2, 3 HAVING sum(len(products)) > 0
"""

EXPENSIVE_ORDERS_SQL = """
SELECT "offset", ts, key, order_id, user_id, products, amount FROM user_orders WHERE amount >= 1000
"""

ORDER_PRODUCT_LISTS_SQL = 'SELECT "offset", key, products FROM user_orders'

PURCHASED_PRODUCTS_SQL = """
SELECT "offset", CAST(position AS INTEGER) AS position, key, product FROM (
  SELECT "offset", key, unnest(products) AS product, unnest(range(len(products))) AS position FROM user_orders
)
"""

PAID_PAYMENTS_SQL = """SELECT "offset", ts, key, order_id FROM payments WHERE status = 'PAID'"""

ORDERS_BY_ORDER_ID_SQL = """SELECT "offset", order_id AS key, ts, user_id, products, amount FROM user_orders"""

PRODUCT_COUNT_CHANGELOG_SQL = """
SELECT "offset", CAST(position AS INTEGER) AS position, key, product,
       row_number() OVER (PARTITION BY key ORDER BY "offset", position) AS count
FROM (
  SELECT "offset", key, unnest(products) AS product, unnest(range(len(products))) AS position
  FROM user_orders WHERE key IS NOT NULL
)
"""

_LAST_PROFILE = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn FROM profile_changes
) WHERE rn = 1
"""

LATEST_PROFILES_SQL = f'SELECT key, profile, "offset", ts FROM ({_LAST_PROFILE}) WHERE profile IS NOT NULL'

COMPACT_CHANGELOG_SQL = f'SELECT "offset", ts, key, profile FROM ({_LAST_PROFILE})'

_DISCOUNTS = """
SELECT key, profile, factor, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn FROM discount_rates
) WHERE rn = 1 AND profile IS NOT NULL
"""

DISCOUNT_TABLE_SQL = _DISCOUNTS

# Each order with the profile row current at its time (brute force over versions).
_ORDER_PROFILE = """
WITH versions AS (
  SELECT o."offset" AS order_offset, p.profile, p."offset" AS profile_offset,
         row_number() OVER (PARTITION BY o."offset" ORDER BY p.ts DESC, p."offset" DESC) AS rn
  FROM user_orders o JOIN profile_changes p ON p.key = o.key AND p.ts <= o.ts
), current_profile AS (
  SELECT order_offset, profile, profile_offset FROM versions WHERE rn = 1
), with_profile AS (
  SELECT o.*, c.profile, c.profile_offset
  FROM user_orders o JOIN current_profile c ON c.order_offset = o."offset"
  WHERE c.profile IS NOT NULL
), discounted AS (
  SELECT w."offset" AS order_offset, w.order_id, w.user_id, w.products, w.profile, d.factor,
         w.amount * d.factor AS amount, w.ts
  FROM with_profile w JOIN (""" + _DISCOUNTS + """) d ON d.key = w.profile
), paid AS (
  SELECT d.order_id, d.user_id, d.products, d.amount, d.profile, d.order_offset,
         p."offset" AS payment_offset, greatest(d.ts, p.ts) AS ts
  FROM discounted d JOIN payments p
    ON p.key = d.order_id AND p.status = 'PAID'
   AND p.ts BETWEEN d.ts - INTERVAL 5 MINUTE AND d.ts + INTERVAL 5 MINUTE
)
"""

ORDERS_WITH_PROFILE_SQL = _ORDER_PROFILE + """
SELECT "offset" AS order_offset, order_id, key, profile, profile_offset FROM with_profile
"""

DISCOUNTED_ORDERS_SQL = _ORDER_PROFILE + """
SELECT order_offset, order_id, user_id, products, profile, factor, amount FROM discounted
"""

ORDER_PAYMENT_MATCHES_SQL = """
SELECT o."offset" AS order_offset, p."offset" AS payment_offset, o.order_id, p.status,
       o.ts AS order_ts, p.ts AS payment_ts, greatest(o.ts, p.ts) AS ts
FROM user_orders o JOIN payments p
  ON p.key = o.order_id AND p.ts BETWEEN o.ts - INTERVAL 5 MINUTE AND o.ts + INTERVAL 5 MINUTE
"""

PAID_ORDERS_SQL = _ORDER_PROFILE + "SELECT * FROM paid"

UNPAID_ORDERS_SQL = _ORDER_PROFILE + """
SELECT order_offset, order_id, user_id, amount FROM discounted d
WHERE NOT EXISTS (SELECT 1 FROM paid p WHERE p.order_offset = d.order_offset)
"""

DOUBLE_PAID_ORDERS_SQL = _ORDER_PROFILE + """
SELECT order_offset, order_id, count(*) AS paid_count FROM paid GROUP BY 1, 2 HAVING count(*) >= 2
"""

ORDER_DROP_AUDIT_SQL = _ORDER_PROFILE + """
, counts AS (SELECT order_offset, count(*) AS n FROM paid GROUP BY 1)
, prof AS (SELECT order_offset, profile FROM current_profile)
SELECT o."offset" AS order_offset, o.order_id,
       CASE WHEN o.key IS NULL THEN 'no_key'
            WHEN pr.profile IS NULL THEN 'no_profile'
            WHEN NOT EXISTS (SELECT 1 FROM discounted d WHERE d.order_offset = o."offset") THEN 'no_discount'
            WHEN c.n IS NULL THEN 'unpaid' ELSE 'paid' END AS outcome,
       coalesce(c.n, 0) AS paid_count
FROM user_orders o LEFT JOIN prof pr ON pr.order_offset = o."offset"
LEFT JOIN counts c ON c.order_offset = o."offset"
"""

_STREAM_TIME = """
  SELECT '{t}' AS source, "offset", ts,
         max(ts) OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM {t}
"""

LATE_ARRIVALS_SQL = (
    "SELECT source, \"offset\", ts, stream_time, (epoch_us(stream_time) - epoch_us(ts)) / 1e6 AS lag_seconds FROM ("
    + " UNION ALL ".join(_STREAM_TIME.format(t=t) for t in ("feed_messages", "user_orders", "payments"))
    + ") WHERE ts < stream_time - INTERVAL 3600 SECOND"
)

# ----------------------------------------------------------------------------- feed

_EDGES = """
WITH edges AS (
  SELECT to_user AS followee, from_user AS follower, kind = 'Follow' AS is_follow, "offset"
  FROM feed_messages
  WHERE kind IN ('Follow', 'Unfollow') AND from_user IS NOT NULL AND to_user IS NOT NULL
)
"""

FOLLOW_UNFOLLOW_EVENTS_SQL = """
SELECT "offset", seq, kind, from_user, to_user, ts FROM feed_messages WHERE kind IN ('Follow', 'Unfollow')
"""

MESSAGES_BY_SENDER_SQL = """
SELECT "offset", from_user AS sender, kind, to_user, ts FROM feed_messages
WHERE kind IN ('Follow', 'Update') AND from_user IS NOT NULL
"""

_FOLLOWER_SETS = """
, last AS (SELECT followee, follower, arg_max(is_follow, "offset") AS member FROM edges GROUP BY 1, 2)
SELECT followee,
       coalesce(list(follower ORDER BY follower) FILTER (WHERE member), []::BIGINT[]) AS followers,
       count(*) FILTER (WHERE member) AS follower_count
FROM last GROUP BY followee
"""

FOLLOWER_TABLE_SQL = _EDGES + _FOLLOWER_SETS

FOLLOWER_TABLE_COMPACTION_SQL = f"""
SELECT followee, (SELECT max("offset") FROM feed_messages m WHERE m.to_user = t.followee
                  AND m.from_user IS NOT NULL AND m.kind IN ('Follow', 'Unfollow')) AS "offset",
       followers, follower_count
FROM ({FOLLOWER_TABLE_SQL}) t
"""

FOLLOWERS_AS_OF_SQL = (
    _EDGES.replace(
        "AND to_user IS NOT NULL",
        'AND to_user IS NOT NULL AND "offset" <= (SELECT "offset" FROM feed_messages ORDER BY "offset" '
        "LIMIT 1 OFFSET (SELECT count(*) // 2 FROM feed_messages))",
    )
    + _FOLLOWER_SETS
)

FOLLOWER_COUNT_CHANGELOG_SQL = _EDGES + """
, states AS (
  SELECT e.*, lag(is_follow) OVER (PARTITION BY followee, follower ORDER BY "offset") AS was
  FROM edges e
)
SELECT "offset", followee, CASE WHEN is_follow THEN 'Follow' ELSE 'Unfollow' END AS kind,
       sum(CAST(is_follow AS INTEGER) - CAST(coalesce(was, false) AS INTEGER))
         OVER (PARTITION BY followee ORDER BY "offset") AS follower_count
FROM states
"""

# Followers of each point's author just before the point, by brute force.
_POINT_FOLLOWERS = """
, members AS (
  SELECT p."offset" AS point, e.follower, arg_max(e.is_follow, e."offset") AS member
  FROM points p JOIN edges e ON e.followee = p.author AND e."offset" < p."offset"
  GROUP BY 1, 2
)
"""

_UPDATES = """
, points AS (
  SELECT "offset", from_user AS author FROM feed_messages WHERE kind = 'Update' AND from_user IS NOT NULL
)
"""

DELIVER_FEED_SQL = _EDGES + _UPDATES + _POINT_FOLLOWERS + """
SELECT m."offset", x.follower AS recipient, m.seq, m.kind, m.from_user, m.to_user, m.ts
FROM members x JOIN feed_messages m ON m."offset" = x.point WHERE x.member
UNION ALL
SELECT "offset", to_user, seq, kind, from_user, to_user, ts FROM feed_messages
WHERE kind = 'Follow' AND from_user IS NOT NULL AND to_user IS NOT NULL
"""

INBOX_SIZES_SQL = """
SELECT recipient, count(*) FILTER (WHERE kind = 'Follow') AS notices,
       count(*) FILTER (WHERE kind = 'Update') AS updates, count(*) AS total
FROM (""" + DELIVER_FEED_SQL + """) GROUP BY recipient
"""

UPDATE_REACH_SQL = _EDGES + _UPDATES + _POINT_FOLLOWERS + """
SELECT p."offset", p.author, count(x.follower) FILTER (WHERE x.member) AS reach
FROM points p LEFT JOIN members x ON x.point = p."offset" GROUP BY 1, 2
"""

MESSAGES_WITH_FOLLOWERS_SQL = _EDGES + """
, points AS (
  SELECT "offset", from_user AS author, kind, to_user FROM feed_messages
  WHERE kind IN ('Follow', 'Update') AND from_user IS NOT NULL
)
""" + _POINT_FOLLOWERS + """
SELECT p."offset", p.author AS sender, p.kind, p.to_user,
       coalesce(list(x.follower ORDER BY x.follower) FILTER (WHERE x.member), []::BIGINT[]) AS followers,
       count(x.follower) FILTER (WHERE x.member) AS follower_count
FROM points p LEFT JOIN members x ON x.point = p."offset" GROUP BY 1, 2, 3, 4
"""

_GAP = """
WITH present AS (SELECT DISTINCT seq FROM feed_messages WHERE seq >= 1),
gap AS (
  SELECT min(c) AS g FROM (SELECT seq + 1 AS c FROM present UNION ALL SELECT 1)
  WHERE c NOT IN (SELECT seq FROM present)
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY "offset") AS rn FROM feed_messages WHERE seq IS NOT NULL
  ) WHERE rn = 1
),
released AS (
  SELECT seq, "offset", kind, from_user, to_user, ts FROM firsts, gap WHERE seq >= 1 AND seq < gap.g
)
"""

RESEQUENCE_MESSAGES_SQL = _GAP + "SELECT * FROM released"

PENDING_MESSAGES_SQL = _GAP + """
SELECT seq, "offset", kind, from_user, to_user, ts, gap.g AS gap FROM firsts, gap WHERE seq > gap.g
"""

SEQUENCE_AUDIT_SQL = """
WITH arrivals AS (
  SELECT "offset", seq, min("offset") OVER (PARTITION BY seq) AS first_offset FROM feed_messages
), firsts AS (
  SELECT seq, min("offset") AS f FROM feed_messages WHERE seq >= 1 GROUP BY seq
), judged AS (
  -- n is in order iff 1..n-1 all exist and all arrived before n's first arrival.
  SELECT seq,
         row_number() OVER (ORDER BY seq) = seq
         AND coalesce(max(f) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) < f
           AS in_order
  FROM firsts
)
SELECT r."offset", r.seq,
       CASE WHEN r.seq IS NULL OR r.seq < 1 OR r."offset" <> r.first_offset THEN 'stale'
            WHEN j.in_order THEN 'in_order' ELSE 'early' END AS status
FROM arrivals r LEFT JOIN judged j USING (seq)
"""

SEQUENCE_GAPS_SQL = """
WITH present AS (SELECT DISTINCT seq FROM feed_messages WHERE seq >= 1 UNION SELECT 0),
pairs AS (SELECT lag(seq) OVER (ORDER BY seq) AS prev, seq FROM present)
SELECT prev + 1 AS gap_start, seq - 1 AS gap_end, seq - prev - 1 AS missing FROM pairs WHERE seq > prev + 1
"""

ORDERED_FOLLOWER_TABLE_SQL = _GAP + """
, edges AS (
  SELECT to_user AS followee, from_user AS follower, kind = 'Follow' AS is_follow, seq AS "offset"
  FROM released WHERE kind IN ('Follow', 'Unfollow') AND from_user IS NOT NULL AND to_user IS NOT NULL
)
""" + _FOLLOWER_SETS

ORDERED_FEED_DELIVERY_SQL = _GAP + """
, edges AS (
  SELECT to_user AS followee, from_user AS follower, kind = 'Follow' AS is_follow, seq AS "offset"
  FROM released WHERE kind IN ('Follow', 'Unfollow') AND from_user IS NOT NULL AND to_user IS NOT NULL
), points AS (
  SELECT seq AS "offset", from_user AS author FROM released WHERE kind = 'Update' AND from_user IS NOT NULL
)
""" + _POINT_FOLLOWERS + """
SELECT r.seq, x.follower AS recipient, r."offset", r.kind, r.from_user, r.to_user, r.ts
FROM members x JOIN released r ON r.seq = x.point WHERE x.member
UNION ALL
SELECT seq, to_user, "offset", kind, from_user, to_user, ts FROM released
WHERE kind = 'Follow' AND from_user IS NOT NULL AND to_user IS NOT NULL
"""

ROUTE_MESSAGES_SQL = """
SELECT "offset", CASE WHEN kind IN ('Follow', 'Unfollow') THEN 'graph' WHEN kind = 'Update' THEN 'updates'
                      WHEN kind = 'Connect' THEN 'connects' ELSE 'default' END AS branch
FROM feed_messages
"""

ORACLES: dict[str, str] = {
    "word_count": WORD_COUNT_SQL,
    "word_count_changelog": WORD_COUNT_CHANGELOG_SQL,
    "top_words": TOP_WORDS_SQL,
    "products_per_user": PRODUCTS_PER_USER_SQL,
    "products_by_first_letter": PRODUCTS_BY_FIRST_LETTER_SQL,
    "products_per_user_10s": PRODUCTS_PER_USER_10S_SQL,
    "windowed_counts_with_grace": WINDOWED_COUNTS_WITH_GRACE_SQL,
    "expensive_orders": EXPENSIVE_ORDERS_SQL,
    "order_product_lists": ORDER_PRODUCT_LISTS_SQL,
    "purchased_products": PURCHASED_PRODUCTS_SQL,
    "paid_payments": PAID_PAYMENTS_SQL,
    "orders_by_order_id": ORDERS_BY_ORDER_ID_SQL,
    "product_count_changelog": PRODUCT_COUNT_CHANGELOG_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "latest_profiles": LATEST_PROFILES_SQL,
    "discount_table": DISCOUNT_TABLE_SQL,
    "compact_changelog": COMPACT_CHANGELOG_SQL,
    "merge_profile_updates": LATEST_PROFILES_SQL,
    "orders_with_profile": ORDERS_WITH_PROFILE_SQL,
    "discounted_orders": DISCOUNTED_ORDERS_SQL,
    "order_payment_matches": ORDER_PAYMENT_MATCHES_SQL,
    "paid_orders": PAID_ORDERS_SQL,
    "unpaid_orders": UNPAID_ORDERS_SQL,
    "double_paid_orders": DOUBLE_PAID_ORDERS_SQL,
    "order_drop_audit": ORDER_DROP_AUDIT_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "follow_unfollow_events": FOLLOW_UNFOLLOW_EVENTS_SQL,
    "messages_by_sender": MESSAGES_BY_SENDER_SQL,
    "follower_table": FOLLOWER_TABLE_SQL,
    "follower_table_compaction": FOLLOWER_TABLE_COMPACTION_SQL,
    "followers_as_of": FOLLOWERS_AS_OF_SQL,
    "follower_count_changelog": FOLLOWER_COUNT_CHANGELOG_SQL,
    "deliver_feed": DELIVER_FEED_SQL,
    "inbox_sizes": INBOX_SIZES_SQL,
    "update_reach": UPDATE_REACH_SQL,
    "messages_with_followers": MESSAGES_WITH_FOLLOWERS_SQL,
    "resequence_messages": RESEQUENCE_MESSAGES_SQL,
    "pending_messages": PENDING_MESSAGES_SQL,
    "sequence_audit": SEQUENCE_AUDIT_SQL,
    "sequence_gaps": SEQUENCE_GAPS_SQL,
    "ordered_follower_table": ORDERED_FOLLOWER_TABLE_SQL,
    "ordered_feed_delivery": ORDERED_FEED_DELIVERY_SQL,
    "route_messages": ROUTE_MESSAGES_SQL,
}
