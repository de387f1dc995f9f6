WITH bought AS (
    SELECT o_orderkey, o_custkey, o_orderdate, date_trunc('month', o_orderdate) AS m,
           CASE WHEN o_totalprice IS NULL OR isnan(o_totalprice) THEN 0 ELSE o_totalprice END AS amt
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
),
calendar AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS s FROM bought),
pairs AS (
    SELECT DISTINCT b.o_custkey, c.s FROM bought b JOIN calendar c ON b.m <= c.s AND b.m > c.s - INTERVAL 6 MONTH
),
activity AS (
    SELECT p.o_custkey, p.s,
           count(*) FILTER (b.m = p.s) AS c1, count(*) FILTER (b.m > p.s - INTERVAL 3 MONTH) AS c3, count(*) AS c6,
           coalesce(sum(amt) FILTER (b.m = p.s), 0) AS a1,
           coalesce(sum(amt) FILTER (b.m > p.s - INTERVAL 3 MONTH), 0) AS a3, sum(amt) AS a6,
           count(DISTINCT CAST(o_orderdate AS DATE)) FILTER (b.m = p.s) AS days
    FROM pairs p JOIN bought b ON b.o_custkey = p.o_custkey AND b.m <= p.s AND b.m > p.s - INTERVAL 6 MONTH
    GROUP BY ALL
),
returns AS (
    SELECT p.o_custkey, p.s, avg(CASE WHEN l_returnflag = 'R' THEN 1.0 ELSE 0.0 END) AS share
    FROM pairs p
    JOIN (SELECT DISTINCT o_orderkey, o_custkey, m FROM bought) b
      ON b.o_custkey = p.o_custkey AND b.m <= p.s AND b.m > p.s - INTERVAL 3 MONTH
    JOIN lineitem ON l_orderkey = o_orderkey
    GROUP BY ALL
)
SELECT a.o_custkey AS customer_id, CAST(a.s AS DATE) AS snapshot_month, c.segment,
       c1 AS txn_count_1m, c3 AS txn_count_3m, c6 AS txn_count_6m,
       a1 AS total_amt_1m, a3 AS total_amt_3m, a6 AS total_amt_6m, days AS active_days_1m, r.share AS return_rate_3m,
       CASE WHEN a.s < (SELECT max(m) FROM bought) THEN CAST(EXISTS (
           SELECT 1 FROM bought b WHERE b.o_custkey = a.o_custkey AND b.m = a.s + INTERVAL 1 MONTH) AS INT) END AS buys_next_1m
FROM activity a
LEFT JOIN returns r ON r.o_custkey = a.o_custkey AND r.s = a.s
LEFT JOIN (SELECT c_custkey, max(c_mktsegment) AS segment FROM customer GROUP BY 1) c ON c.c_custkey = a.o_custkey
