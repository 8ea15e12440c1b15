-- uses: purchases
SELECT count(*) AS total_users,
       coalesce(sum(came_back), 0)::BIGINT AS repeat_users,
       round((100 * avg(came_back))::DECIMAL(38, 10), 2)::DOUBLE AS repeat_rate_pct
FROM (SELECT (count(*) > 1)::INT AS came_back FROM purchases GROUP BY buyer)
