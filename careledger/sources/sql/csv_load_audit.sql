SELECT entity, file_name, bool_or(line_no = 1 AND is_header) AS header_ok, count() AS line_count,
       count() FILTER (verdict = 'skipped') AS skipped_lines,
       count() FILTER (verdict = 'bad_quote') AS bad_quote_lines,
       count() FILTER (verdict = 'bad_width') AS bad_width_lines,
       count() FILTER (verdict = 'bad_value') AS bad_value_lines,
       count() FILTER (verdict = 'accepted') AS accepted_lines
FROM $judged_export_lines
GROUP BY entity, file_name
