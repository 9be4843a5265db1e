WITH {views}
SELECT org_id, status, orders, share
FROM (SELECT org_id, status, count(*) AS orders,
          count(*) / sum(count(*)) OVER (PARTITION BY org_id) AS share
      FROM order_statuses GROUP BY org_id, status)
LEFT JOIN tenant_settings USING (org_id)
WHERE NOT list_contains([lower(word) FOR word IN
    coalesce(authorized_statuses, ['authorized']) || coalesce(nar_statuses, ['no_auth_required'])
    || coalesce(pending_statuses, ['pending']) || coalesce(denied_statuses, ['denied', 'rejected'])
], status)
