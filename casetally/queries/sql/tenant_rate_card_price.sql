-- SQL cannot test a pattern without failing on it, so all patterns are taken to be valid.
WITH {views},
matched AS (
    SELECT DISTINCT ON (org_id, order_id) org_id, order_id, rule_no, value_usd
    FROM live_orders JOIN rate_rules USING (org_id)
    WHERE trimmed_name <> ''
        AND regexp_matches(trimmed_name, if(flags LIKE '%i%', '(?i)', '') || pattern)
    ORDER BY rule_no
)
SELECT org_id, order_id, rule_no, own_price AS price_usd, own_price - o.price_usd AS difference_usd
FROM (SELECT *, if(org_id IN (SELECT org_id FROM rate_rules), coalesce(value_usd, 0), price_usd)
          AS own_price
      FROM live_orders LEFT JOIN matched USING (org_id, order_id)) o
