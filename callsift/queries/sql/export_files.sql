-- Each CSV export's records after the header, and whether its quoting is broken.
SELECT file_id, file_path,
    NOT regexp_full_match(
        content, '("([^"]|"")*"|[^",\n]*)((,|\r?\n)("([^"]|"")*"|[^",\n]*))*') AS broken_quoting,
    list_filter(
        list_transform(
            regexp_extract_all(content, '(?:"[^"]*"|[^"\n])+\n?'),
            lambda line: regexp_replace(line, '\r?\n$', '')),
        lambda line: line <> '')[2:] AS records
FROM transcript_files
