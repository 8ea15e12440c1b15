-- uses: gmv_concentration
SELECT unnest([5, 10, 20, 50]) AS top_pct,
       'Top ' || unnest([5, 10, 20, 50]) || '%' AS label,
       unnest([*COLUMNS('share')]) AS share_pct
FROM gmv_concentration
