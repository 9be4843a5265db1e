WITH {views}
SELECT org_id, order_id, modality, price_usd FROM live_orders
