-- uses: spenders
WITH placed AS (
    SELECT spend,
           row_number() OVER greatest_first AS users,
           sum(spend) OVER greatest_first AS so_far,
           count(*) OVER () AS n,
           nullif(sum(spend) OVER (), 0)::DOUBLE AS total
    FROM spenders
    WHERE spend IS NOT NULL
    WINDOW greatest_first AS (ORDER BY spend DESC, buyer)
)
SELECT top_pct::INT AS top_pct, users, so_far::DOUBLE AS gmv,
       round((100 * so_far / total)::DECIMAL(38, 10), 2)::DOUBLE AS share_pct,
       (SELECT sum(spend * (n + 1 - 2 * users)) / max(n * total) FROM placed) AS gini
FROM generate_series(1, 100) AS pcts(top_pct)
JOIN placed ON users = ceil(top_pct * (SELECT count(*) FROM placed) / 100)
