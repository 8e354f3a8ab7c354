WITH per_file AS (
    SELECT drop_file, feed,
           count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> '') AS data_lines,
           min(received_at) AS first_received, max(received_at) AS last_received
    FROM feed_lines GROUP BY drop_file, feed)
SELECT CAST(regexp_extract(drop_file, 'incoming/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS drop_night,
       feed, count(*) AS files, sum(data_lines) AS data_lines,
       count(*) FILTER (WHERE data_lines = 0) AS header_only_files,
       min(first_received) AS first_received, max(last_received) AS last_received
FROM per_file GROUP BY 1, 2
