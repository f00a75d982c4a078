-- DuckDB: cart_refetch_diff, over the landing tables registered as views.
WITH pulls AS (SELECT DISTINCT * FROM cart_feed),
numbered AS (SELECT row_number() OVER () AS rid, id, fetched_at, products FROM pulls),
times AS (SELECT id, fetched_at, lag(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS prev
          FROM (SELECT DISTINCT id, fetched_at FROM pulls)),
pairs AS (SELECT r.rid, p.rid AS prid, r.id AS cart_id, r.fetched_at, t.prev AS previous_fetched_at,
                 r.products AS cur, p.products AS old
          FROM numbered r JOIN times t ON r.id = t.id AND r.fetched_at = t.fetched_at
          JOIN numbered p ON p.id = r.id AND p.fetched_at = t.prev),
cur_e AS (SELECT rid, prid, e.id AS pid, e.quantity AS q, count(*) AS n
          FROM (SELECT rid, prid, unnest(cur) AS e FROM pairs) GROUP BY rid, prid, pid, q),
old_e AS (SELECT rid, prid, e.id AS pid, e.quantity AS q, count(*) AS n
          FROM (SELECT rid, prid, unnest(old) AS e FROM pairs) GROUP BY rid, prid, pid, q),
d AS (SELECT coalesce(c.rid, o.rid) AS rid, coalesce(c.prid, o.prid) AS prid,
             coalesce(c.n, 0) AS cn, coalesce(o.n, 0) AS onn
      FROM cur_e c FULL JOIN old_e o ON c.rid = o.rid AND c.prid = o.prid
           AND c.pid IS NOT DISTINCT FROM o.pid AND c.q IS NOT DISTINCT FROM o.q)
SELECT p.cart_id, p.fetched_at, p.previous_fetched_at,
       CAST(coalesce(sum(greatest(cn - onn, 0)), 0) AS BIGINT) AS lines_added,
       CAST(coalesce(sum(greatest(onn - cn, 0)), 0) AS BIGINT) AS lines_removed
FROM pairs p LEFT JOIN d ON d.rid = p.rid AND d.prid = p.prid
GROUP BY p.rid, p.prid, p.cart_id, p.fetched_at, p.previous_fetched_at
