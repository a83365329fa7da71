WITH {delivered_lines}, {parsed_records}
SELECT source, line_no, ts, thread, level, logger, message FROM records
