WITH {delivered_lines}, {space_hits}
SELECT DISTINCT source, line_no, line FROM hits WHERE sec IS NULL
