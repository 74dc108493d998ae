-- uses: calls
SELECT call_id, sample_id,
       CASE WHEN NOT is_valid THEN 'invalid'
            WHEN called_at IS NULL THEN 'untimed'
            WHEN sent_at > called_at + INTERVAL 1 HOUR THEN 'late'
            ELSE 'accepted' END AS route,
       (epoch_us(sent_at) - epoch_us(called_at)) / 1e6 AS delay_seconds
FROM calls
