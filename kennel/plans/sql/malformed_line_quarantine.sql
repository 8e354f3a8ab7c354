SELECT drop_file, line_no, feed, reason, text AS line FROM drop_checked WHERE reason IS NOT NULL
