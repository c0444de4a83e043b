SELECT feed_id, poll_ts, is_usable, if(is_usable, len(entries), 0) AS n_pulled, coalesce(fresh, 0) AS n_new,
    n_pulled - n_new AS n_stale
FROM (${parts/polls})
LEFT JOIN (SELECT feed_id, poll_ts, count(*) AS fresh FROM (${new_reports_by_poll}) GROUP BY ALL)
    USING (feed_id, poll_ts)
