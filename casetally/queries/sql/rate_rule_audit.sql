WITH {views}
SELECT regimen, count(rule_no)::INT AS matched_rules,
    coalesce(string_agg(modality, ',' ORDER BY rule_no), '') AS modalities, orders, tenants,
    coalesce(arg_min(value_usd, rule_no), 0)::BIGINT AS price_usd,
    coalesce(max(value_usd), 0)::BIGINT AS highest_price_usd
FROM (SELECT coalesce(regimen_name, '') AS regimen, count(*) AS orders,
          count(DISTINCT org_id) AS tenants
      FROM live_orders GROUP BY ALL)
LEFT JOIN rule_hits ON regimen_name = regimen
GROUP BY ALL HAVING matched_rules <> 1
