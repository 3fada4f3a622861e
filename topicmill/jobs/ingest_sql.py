"""DuckDB reference queries for the jobs in ``ingest``."""

from topicmill.jobs.inputs_sql import strip

LABEL_FROM_NAME = """
WITH files AS (
    SELECT file_path, string_split(file_path, '/') AS parts, parts[-1][1] AS class_name
    FROM news_files)
SELECT file_path, class_name, regexp_matches(class_name, '[0-9]') AS is_digit,
       count(DISTINCT if(len(parts) > 1, parts[1], '')) OVER (PARTITION BY class_name) AS n_sections
FROM files
"""

READ_NAMED_LINES = r"""
SELECT line_id, coalesce(regexp_matches(raw_line, '^[^\t]+\.txt\t'), false) AS is_valid,
       if(is_valid, regexp_extract(raw_line, '^([^\t]+)\.txt\t', 1), NULL) AS file_stem,
       if(is_valid, regexp_replace(raw_line, '^[^\t]*\t', ''), NULL) AS body
FROM news_lines
"""

LOAD_STOP_LISTS = f"""
SELECT list_name, {strip("raw_line")} AS term, count(*) AS n_lines
FROM stop_lines WHERE term <> '' GROUP BY ALL
"""

MERGE_DICTIONARIES = f"""
WITH entries AS (SELECT * REPLACE ({strip("term")} AS term) FROM dict_entries)
SELECT term, coalesce(freq, 1) AS freq, word_tag, dict_name
FROM entries WHERE term <> ''
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY term) AND coalesce(freq, 1) > 0
"""
