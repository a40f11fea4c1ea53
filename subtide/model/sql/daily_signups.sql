SELECT created_at AS date_day, count(*) AS new_signups FROM raw_users GROUP BY ALL
