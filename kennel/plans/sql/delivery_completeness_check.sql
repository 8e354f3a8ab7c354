WITH received AS (
    SELECT drop_file, sum(strlen(line) + 1)::BIGINT AS received_bytes,
           md5(string_agg(line || chr(10), '' ORDER BY line_no)) AS received_md5
    FROM feed_lines GROUP BY drop_file)
SELECT coalesce(m.drop_file, r.drop_file) AS drop_file,
       CASE WHEN r.drop_file IS NULL THEN 'missing' WHEN m.drop_file IS NULL THEN 'unlisted'
            WHEN received_bytes < sent_bytes THEN 'partial' WHEN received_bytes > sent_bytes THEN 'surplus'
            WHEN received_md5 <> lower(sent_md5) THEN 'altered' ELSE 'complete' END AS status,
       sent_bytes, received_bytes
FROM drop_manifest m FULL JOIN received r ON m.drop_file = r.drop_file
