SELECT file_name, line_no, arrived_at, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM log_lines
