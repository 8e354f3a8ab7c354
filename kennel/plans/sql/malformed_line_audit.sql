SELECT f.drop_file, f.feed, count(c.line_no) AS data_lines,
       count(c.line_no) FILTER (WHERE c.reason IS NOT NULL) AS malformed_lines,
       min(c.line_no) FILTER (WHERE c.reason IS NOT NULL) AS first_bad_line
FROM (SELECT DISTINCT drop_file, feed FROM feed_lines) f
LEFT JOIN drop_checked c ON c.drop_file = f.drop_file
GROUP BY f.drop_file, f.feed
