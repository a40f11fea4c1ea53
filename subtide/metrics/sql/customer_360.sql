WITH owned_invoices AS (SELECT * FROM raw_invoices JOIN raw_subscriptions USING (subscription_id))
SELECT user_id, industry, region, created_at AS signup_date,
       (SELECT count(*) FROM raw_subscriptions WHERE user_id = u.user_id) AS subscriptions,
       (SELECT CAST(ifnull(sum(price_usd), 0) AS DECIMAL(20, 2)) FROM raw_subscriptions JOIN raw_plans USING (plan_id)
        WHERE user_id = u.user_id AND start_at <= DATE '2024-12-31'
          AND ifnull(end_at, 'infinity') > DATE '2024-12-31') AS mrr_usd,
       (SELECT count(*) FROM raw_events WHERE user_id = u.user_id) AS event_count,
       (SELECT count(DISTINCT CAST(event_time AS DATE)) FROM raw_events WHERE user_id = u.user_id) AS active_days,
       (SELECT max(event_time) FROM raw_events WHERE user_id = u.user_id) AS last_event_time,
       (SELECT CAST(ifnull(sum(amount_usd), 0) AS DECIMAL(20, 2)) FROM owned_invoices
        WHERE user_id = u.user_id AND paid_at IS NOT NULL) AS paid_revenue_usd,
       (SELECT count(failed_at) FROM owned_invoices WHERE user_id = u.user_id AND paid_at IS NULL) AS invoices_failed,
       (SELECT count(*) FROM raw_tickets WHERE user_id = u.user_id) AS tickets_created,
       (SELECT count(*) FROM raw_tickets WHERE user_id = u.user_id AND resolved_at IS NULL) AS open_tickets,
       (SELECT avg(csat) FROM raw_tickets WHERE user_id = u.user_id) AS avg_csat,
       (SELECT nps_score FROM raw_nps WHERE user_id = u.user_id
        ORDER BY survey_at DESC, nps_id DESC LIMIT 1) AS latest_nps
FROM raw_users u
