"""DuckDB reference SQL for this package's queries, used to compute expected results in tests."""

from cohortmill.operators.sql import curated, in_segment

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"]*)'


def _text_field_sql(column: str) -> str:
    return f"nullif(fields[list_position(header, '{column}')], '')"


def _typed_field_sql(column: str, pattern: str, sql_type: str) -> str:
    return f"if(regexp_full_match({_text_field_sql(column)}, '{pattern}'), TRY_CAST({_text_field_sql(column)} AS {sql_type}), NULL) AS {column}"


def _bigint_field_sql(column: str) -> str:
    return _typed_field_sql(column, "-?[0-9]+", "BIGINT")


def _double_field_sql(column: str) -> str:
    return _typed_field_sql(column, "-?[0-9]+([.][0-9]+)?", "DOUBLE")


_PARSED_CTES = rf"""
files AS (
    SELECT upload_id,
           [line FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') IF line <> '']
               AS lines
    FROM csv_uploads
),
split AS (
    SELECT upload_id, line_no,
           CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')
                THEN [if(f[2] = '"', replace(f[3:-2], '""', '"'), f[2:])
                    FOR f IN regexp_extract_all(',' || line, ',{_FIELD_PATTERN}')]
           END AS fields
    FROM (SELECT upload_id, unnest(lines) AS line, unnest(range(len(lines)))::INT AS line_no FROM files)
),
headers AS (SELECT upload_id, fields AS header FROM split WHERE line_no = 0),
data AS (
    SELECT upload_id, line_no, header, if(len(fields) = len(header), fields, NULL) AS fields
    FROM split JOIN headers USING (upload_id) WHERE line_no > 0
)
"""

CSV_SCAN = f"""
WITH {_PARSED_CTES}
SELECT upload_id, line_no, fields IS NULL AS malformed, {_bigint_field_sql("result_id")}, {_bigint_field_sql("user_id")}, {_bigint_field_sql("subtest_id")},
       {_text_field_sql("gender")} AS gender, {_double_field_sql("age")}, {_text_field_sql("country")} AS country, {_double_field_sql("education_level")},
       {_double_field_sql("raw_score")}, {_text_field_sql("remarks")} AS remarks
FROM data
"""

CSV_SCHEMA_INFERENCE = f"""
WITH {_PARSED_CTES},
names AS (SELECT upload_id, unnest(range(1, len(header) + 1))::INT AS column_no, unnest(header) AS column_name
    FROM headers),
cells AS (
    SELECT upload_id, column_no, column_name, nullif(fields[column_no], '') AS cell
    FROM names LEFT JOIN data USING (upload_id)
)
SELECT upload_id, column_no, column_name, count(cell) AS value_count,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) AND count(TRY_CAST(cell AS INTEGER)) = count(cell)
                THEN 'int'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) AND count(TRY_CAST(cell AS BIGINT)) = count(cell)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, 'NaN|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
                THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells
GROUP BY upload_id, column_no, column_name
"""

UPLOAD_QUALITY_GATE = f"""
WITH {_PARSED_CTES},
counted AS (
    SELECT upload_id, count(line_no) AS data_lines, count(*) FILTER (malformed) AS malformed_lines,
           count(*) FILTER (NOT malformed AND (gender || country IS NULL OR age + education_level + raw_score IS NULL))
               AS incomplete_lines
    FROM csv_uploads LEFT JOIN ({CSV_SCAN}) USING (upload_id)
    GROUP BY upload_id
)
SELECT counted.*,
       CASE WHEN data_lines = 0 THEN 'empty'
            WHEN list_has_all(header, ['gender', 'age', 'country', 'education_level', 'raw_score']) IS NOT TRUE
                THEN 'missing_column'
            WHEN malformed_lines > 0 THEN 'malformed'
            WHEN incomplete_lines > 0 THEN 'incomplete'
            ELSE 'passed' END AS verdict
FROM counted LEFT JOIN headers USING (upload_id)
"""

UPLOAD_SCHEMA_CHANGES = f"""
WITH {_PARSED_CTES},
paired AS (
    SELECT upload_id, site, header, lag(upload_id) OVER turn AS previous_upload_id, lag(header) OVER turn AS earlier
    FROM csv_uploads JOIN headers USING (upload_id)
    WHERE header IS NOT NULL
    WINDOW turn AS (PARTITION BY site ORDER BY uploaded_at, upload_id)
)
SELECT upload_id, site, previous_upload_id,
       coalesce(array_to_string(list_sort(list_distinct([n FOR n IN header IF NOT list_has(earlier, n)])), ','), '')
           AS added,
       coalesce(array_to_string(list_sort(list_distinct([n FOR n IN earlier IF NOT list_has(header, n)])), ','), '')
           AS dropped,
       list_filter(header, lambda n, i: list_has(earlier, n) AND list_position(header, n) = i)
           <> list_filter(earlier, lambda n, i: list_has(header, n) AND list_position(earlier, n) = i) AS reordered
FROM paired
WHERE header <> earlier
"""

CURATE_UPLOADS = f"""
WITH current AS (
    SELECT upload_id FROM csv_uploads
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1
),
sound AS (SELECT * EXCLUDE (line_no, malformed) FROM ({CSV_SCAN}) SEMI JOIN current USING (upload_id))
{curated(in_segment(), source="sound")}
"""
