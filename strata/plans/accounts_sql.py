"""Reference SQL (DuckDB dialect) stating what the account jobs return.

Each view is named after the input table it reads; these queries are an
independent statement of the same rules used to test the Spark plans.
"""

_TRACKED = "c_name, c_address, c_phone, c_acctbal, c_mktsegment, c_comment, record_type"
_TRACKED_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in _TRACKED.split(", "))

CDC_SCD1_LATEST_SQL = f"""
SELECT c_custkey, {_TRACKED}, processing_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY c_custkey
                               ORDER BY processing_timestamp DESC, {_TRACKED_DESC}) AS rn
  FROM account_changes) WHERE rn = 1
"""

# one event per (key, sequence); drop events equal to their predecessor; end at the next survivor
CDC_SCD2_HISTORY_SQL = f"""
WITH ev AS (
  SELECT * FROM (
    SELECT c_custkey, processing_timestamp, {_TRACKED},
           row_number() OVER (PARTITION BY c_custkey, processing_timestamp ORDER BY {_TRACKED_DESC}) AS rn
    FROM account_changes) WHERE rn = 1),
marked AS (
  SELECT *, lag(struct_pack({_TRACKED})) OVER (PARTITION BY c_custkey ORDER BY processing_timestamp) AS prev
  FROM ev),
kept AS (
  SELECT * FROM marked
  WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack({_TRACKED}))
SELECT c_custkey, {_TRACKED}, processing_timestamp AS __START_AT,
       lead(processing_timestamp) OVER (PARTITION BY c_custkey ORDER BY processing_timestamp) AS __END_AT
FROM kept
"""

CDC_APPLY_TRUNCATE_SQL = f"""
WITH t AS (SELECT max(processing_timestamp) AS tmax FROM account_changes WHERE operation = 'TRUNCATE'),
d AS (SELECT c_custkey, max(processing_timestamp) AS ldel FROM account_changes
      WHERE operation = 'DELETE' GROUP BY c_custkey),
u AS (SELECT * FROM (
  SELECT a.*, row_number() OVER (PARTITION BY a.c_custkey
                                 ORDER BY processing_timestamp DESC, {_TRACKED_DESC}) AS rn
  FROM account_changes a WHERE operation IS NULL OR operation NOT IN ('DELETE', 'TRUNCATE')) WHERE rn = 1)
SELECT u.c_custkey, {', '.join('u.' + c for c in _TRACKED.split(', '))}, u.processing_timestamp
FROM u LEFT JOIN d USING (c_custkey), t
WHERE u.processing_timestamp > coalesce(greatest(d.ldel, t.tmax), d.ldel, t.tmax, TIMESTAMP '0001-01-01')
"""

CDC_IGNORE_NULL_UPDATES_SQL = f"""
WITH t AS (SELECT max(processing_timestamp) AS tmax FROM account_changes WHERE operation = 'TRUNCATE'),
d AS (SELECT c_custkey, max(processing_timestamp) AS ldel FROM account_changes
      WHERE operation = 'DELETE' GROUP BY c_custkey),
u AS (
  SELECT a.* FROM account_changes a LEFT JOIN d USING (c_custkey), t
  WHERE (operation IS NULL OR operation NOT IN ('DELETE', 'TRUNCATE'))
    AND a.processing_timestamp > coalesce(greatest(d.ldel, t.tmax), d.ldel, t.tmax, TIMESTAMP '0001-01-01')),
o AS (
  SELECT *, row_number() OVER (PARTITION BY c_custkey
                               ORDER BY processing_timestamp, {', '.join(c + ' NULLS FIRST' for c in _TRACKED.split(', '))}) AS pos
  FROM u)
SELECT c_custkey,
       {', '.join(f'arg_max({c}, pos) FILTER (WHERE {c} IS NOT NULL) AS {c}' for c in _TRACKED.split(', '))},
       max(processing_timestamp) AS processing_timestamp
FROM o GROUP BY c_custkey
"""

ERASE_CLOSED_ACCOUNTS_SQL = f"""
SELECT a.* REPLACE (CASE WHEN o.k IS NOT NULL THEN c_name END AS c_name, CASE WHEN o.k IS NOT NULL THEN c_address END AS c_address,
                    CASE WHEN o.k IS NOT NULL THEN c_phone END AS c_phone, CASE WHEN o.k IS NOT NULL THEN c_comment END AS c_comment)
FROM account_changes a LEFT JOIN (SELECT c_custkey AS k FROM ({CDC_IGNORE_NULL_UPDATES_SQL})) o ON a.c_custkey = o.k
"""

ORDER_FEED_CHECKED_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority
FROM order_feed
WHERE o_custkey IS NOT NULL AND o_totalprice >= 0 AND o_orderdate IS NOT NULL
"""

DAILY_ORDERS_BY_STATUS_SQL = f"""
SELECT o_orderdate AS order_date, o_orderstatus, count(o_orderkey) AS order_count,
       CAST(sum(CAST(o_totalprice AS DECIMAL(17,2))) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(o_totalprice AS DECIMAL(17,2))) AS DOUBLE) / count(o_totalprice) AS avg_order_value
FROM ({ORDER_FEED_CHECKED_SQL}) GROUP BY ALL
"""

RULE_SET_ENFORCEMENT_SQL = """
SELECT * FROM (VALUES
  ('valid_order_key', 'fail', (SELECT count(*) FROM order_feed WHERE o_orderkey IS NULL)),
  ('valid_customer_key', 'drop', (SELECT count(*) FROM order_feed WHERE o_custkey IS NULL)),
  ('valid_total_price', 'drop', (SELECT count(*) FROM order_feed WHERE o_totalprice IS NULL OR o_totalprice < 0)),
  ('valid_order_date', 'drop', (SELECT count(*) FROM order_feed WHERE o_orderdate IS NULL)),
  ('reasonable_price', 'warn', (SELECT count(*) FROM order_feed WHERE o_totalprice IS NULL OR o_totalprice >= 1000000)),
  ('valid_order_status', 'warn', (SELECT count(*) FROM order_feed WHERE o_orderstatus IS NULL OR o_orderstatus NOT IN ('O', 'F', 'P'))),
  ('valid_priority', 'warn', (SELECT count(*) FROM order_feed WHERE o_orderpriority IS NULL))
) AS t(rule_name, action, failed_records)
"""

CUSTOMER_ORDERS_SUMMARY_SQL = f"""
SELECT o.o_custkey, c.c_name, c.c_mktsegment, count(o.o_orderkey) AS total_orders,
       CAST(sum(CAST(o.o_totalprice AS DECIMAL(17,2))) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(o.o_totalprice AS DECIMAL(17,2))) AS DOUBLE) / count(o.o_totalprice) AS avg_order_value,
       max(o.o_orderdate) AS last_order_date
FROM ({ORDER_FEED_CHECKED_SQL}) o LEFT JOIN ({CDC_IGNORE_NULL_UPDATES_SQL}) c ON o.o_custkey = c.c_custkey
GROUP BY o.o_custkey, c.c_name, c.c_mktsegment
"""

CDC_APPLY_DELETES_SQL = f"""
WITH ev AS (
  SELECT * FROM (
    SELECT c_custkey, processing_timestamp, {_TRACKED}, coalesce(operation = 'DELETE', false) AS is_del,
           row_number() OVER (PARTITION BY c_custkey, processing_timestamp
                              ORDER BY coalesce(operation = 'DELETE', false) DESC, {_TRACKED_DESC}) AS rn
    FROM account_changes) WHERE rn = 1),
marked AS (
  SELECT *, lag(struct_pack(d := is_del, t := struct_pack({_TRACKED}))) OVER (PARTITION BY c_custkey ORDER BY processing_timestamp) AS prev
  FROM ev),
kept AS (
  SELECT * FROM marked
  WHERE is_del OR prev IS NULL OR prev.d OR prev.t IS DISTINCT FROM struct_pack({_TRACKED})),
spans AS (
  SELECT *, lead(processing_timestamp) OVER (PARTITION BY c_custkey ORDER BY processing_timestamp) AS nxt FROM kept)
SELECT c_custkey, {_TRACKED}, processing_timestamp AS __START_AT, nxt AS __END_AT FROM spans WHERE NOT is_del
"""

SCD2_CURRENT_ROWS_SQL = f"SELECT * EXCLUDE (__END_AT) FROM ({CDC_SCD2_HISTORY_SQL}) WHERE __END_AT IS NULL"

SCD2_CHANGED_KEY_HISTORY_SQL = f"""
SELECT c_custkey, c_address, c_mktsegment, __START_AT, __END_AT,
       CASE WHEN __END_AT IS NULL THEN 'Current' ELSE 'Historical' END AS status
FROM ({CDC_SCD2_HISTORY_SQL}) h
WHERE c_custkey IN (SELECT c_custkey FROM ({CDC_SCD2_HISTORY_SQL}) GROUP BY 1 HAVING count(*) > 1)
"""

SCD2_VERSION_COUNTS_SQL = f"SELECT c_custkey, count(*) AS version_count FROM ({CDC_SCD2_HISTORY_SQL}) GROUP BY 1"

MODIFIED_ACCOUNTS_SEMI_JOIN_SQL = f"""
SELECT c_custkey, record_type, c_address, c_mktsegment, processing_timestamp, operation FROM account_changes
WHERE c_custkey IN (SELECT c_custkey FROM ({CDC_SCD1_LATEST_SQL}) WHERE record_type = 'modified')
"""

FAIL_RULE_GATE_SQL = """
SELECT count(*) FILTER (WHERE o_orderkey IS NULL) AS violations,
       CASE WHEN count(*) FILTER (WHERE o_orderkey IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS outcome
FROM order_feed
"""

_WIN = f"""SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY processing_timestamp DESC, {_TRACKED_DESC}) AS rn"""

MERGE_CONDITIONAL_ACTIONS_SQL = f"""
WITH t AS (SELECT * FROM ({_WIN} FROM account_changes WHERE processing_timestamp < TIMESTAMPTZ '2024-01-01 00:00:00+00')
           WHERE rn = 1 AND (operation IS NULL OR operation NOT IN ('DELETE', 'TRUNCATE'))),
s AS (SELECT * FROM ({_WIN} FROM account_changes WHERE processing_timestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00')
      WHERE rn = 1),
j AS (SELECT t, s, CASE
        WHEN t.c_custkey IS NOT NULL AND s.c_custkey IS NOT NULL AND s.operation = 'DELETE' THEN 'del'
        WHEN t.c_custkey IS NOT NULL AND s.c_custkey IS NOT NULL
             AND (t.c_name, t.c_address, t.c_phone, t.c_acctbal, t.c_mktsegment)
                 IS DISTINCT FROM (s.c_name, s.c_address, s.c_phone, s.c_acctbal, s.c_mktsegment) THEN 'upd'
        WHEN t.c_custkey IS NOT NULL THEN 'keep'
        WHEN s.operation IS DISTINCT FROM 'DELETE' THEN 'ins' ELSE 'skip' END AS act
      FROM t FULL JOIN s ON t.c_custkey = s.c_custkey)
SELECT (t).c_custkey, (t).c_name, (t).c_address, (t).c_phone, (t).c_acctbal, (t).c_mktsegment, (t).processing_timestamp
FROM j WHERE act = 'keep'
UNION ALL
SELECT (s).c_custkey, (s).c_name, (s).c_address, (s).c_phone, (s).c_acctbal, (s).c_mktsegment, (s).processing_timestamp
FROM j WHERE act IN ('upd', 'ins')
"""
