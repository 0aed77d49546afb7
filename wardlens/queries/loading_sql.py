"""DuckDB queries that parse and validate the code lists, extracts and exports."""

CODE_LISTS = r"""
SELECT DISTINCT list_name, regexp_replace(line, '\r$', '') AS code FROM code_lists WHERE code != ''
"""

# Predicate matching ICD-9 codes for sepsis and its comorbidities.
RELEVANT_DIAGNOSIS = """(
    regexp_full_match(code, '5856|51883|78552|9959[0-4]|V580|V581|V5865')
    OR regexp_matches(code, '^(042|1[4589][0-9]|1[67][0-5]|179|20[0-8]|250|428|571)')
)"""

CONVERTED_FIELDS = r"""
    CASE WHEN kind != 'diagnosis' AND regexp_full_match(time_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
         THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN kind != 'diagnosis' AND regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         THEN try_cast(value_text AS DOUBLE) END AS value,
    CASE WHEN coalesce(patient_id, '') = '' OR coalesce(code, '') = '' THEN 'missing_field'
         WHEN kind = 'diagnosis' THEN NULL
         WHEN coalesce(time_text, '') = '' OR coalesce(value_text, '') = '' THEN 'missing_field'
         WHEN ts IS NULL THEN 'bad_time'
         WHEN value IS NULL OR NOT isfinite(value) THEN 'bad_value' END AS reason
"""

PARSED_EXTRACTS = rf"""
WITH lines AS (
    SELECT 'chart' AS kind, * FROM chart_extract
    UNION ALL SELECT 'lab', * FROM lab_extract
    UNION ALL SELECT 'diagnosis', * FROM diagnosis_extract
), texts AS (
    SELECT *, string_split(regexp_replace(line, '\r$', ''), ',') AS parts,
           parts[1] AS patient_id, parts[2] AS code, parts[3] AS time_text, parts[4] AS value_text
    FROM lines WHERE line NOT IN ('', chr(13))
)
SELECT kind, line_id, line, patient_id, code, {CONVERTED_FIELDS} FROM texts
WHERE kind = 'diagnosis' OR code IS NULL
   OR EXISTS (FROM ({CODE_LISTS}) AS listed WHERE listed.list_name = texts.kind AND listed.code = texts.code)
"""

EXTRACT_RECORDS = f"SELECT kind, patient_id, code, ts, value FROM ({PARSED_EXTRACTS}) WHERE reason IS NULL"
EXTRACT_REJECTS = f"SELECT kind, line_id, reason, line FROM ({PARSED_EXTRACTS}) WHERE reason IS NOT NULL"
EXTRACT_CHART = (
    f"SELECT patient_id, code, ts, value FROM ({EXTRACT_RECORDS}) WHERE kind = 'chart'"
)
EXTRACT_LABS = (
    f"SELECT patient_id, code, ts, value FROM ({EXTRACT_RECORDS}) WHERE kind = 'lab'"
)
EXTRACT_DIAGNOSES = (
    f"SELECT patient_id, code FROM ({EXTRACT_RECORDS}) WHERE kind = 'diagnosis'"
)

EXPORT_LINES = r"""
WITH files AS (
    SELECT file_id, kind, [line FOR line IN regexp_split_to_array(csv_text, '\r?\n|\r$') IF line != ''] AS lines
    FROM export_files WHERE kind IN ('chart', 'lab', 'diagnosis')
), lines AS (
    SELECT file_id, kind, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM files
), split AS (
    SELECT file_id, kind, place,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines
)
SELECT kind, place, fields, first(fields) OVER (PARTITION BY file_id ORDER BY place) AS names FROM split
"""

EXPORT_RECORDS = f"""
WITH texts AS (
    SELECT kind, fields[list_position(names, 'SUBJECT_ID')] AS patient_id,
           fields[list_position(names, if(kind = 'diagnosis', 'ICD9_CODE', 'ITEMID'))] AS code,
           fields[list_position(names, 'CHARTTIME')] AS time_text,
           fields[list_position(names, 'VALUENUM')] AS value_text
    FROM ({EXPORT_LINES}) WHERE place > 1
)
SELECT kind, patient_id, code, ts, value FROM (SELECT *, {CONVERTED_FIELDS} FROM texts) WHERE reason IS NULL
"""

EXPORT_CHART = (
    f"SELECT patient_id, code, ts, value FROM ({EXPORT_RECORDS}) WHERE kind = 'chart'"
)
EXPORT_LABS = (
    f"SELECT patient_id, code, ts, value FROM ({EXPORT_RECORDS}) WHERE kind = 'lab'"
)
EXPORT_DIAGNOSES = (
    f"SELECT patient_id, code FROM ({EXPORT_RECORDS}) WHERE kind = 'diagnosis'"
)

EXPORT_COLUMN_PROFILE = f"""
WITH lines AS ({EXPORT_LINES}), headings AS (SELECT DISTINCT kind, unnest(names) AS column_name FROM lines)
SELECT CASE kind WHEN 'chart' THEN 'CHART' WHEN 'lab' THEN 'LAB' ELSE 'Diagnostics' END AS table_name, column_name,
       count(*) FILTER (place > 1) AS records,
       count(nullif(fields[list_position(names, column_name)], '')) FILTER (place > 1) AS filled,
       count(DISTINCT nullif(fields[list_position(names, column_name)], '')) FILTER (place > 1) AS distinct_values
FROM lines JOIN headings USING (kind) GROUP BY ALL
"""

EXTRACTS_FROM_EXPORTS = f"""
SELECT * FROM ({EXPORT_RECORDS}) AS records
WHERE NOT regexp_matches(patient_id || code, '[,"]')
  AND CASE WHEN kind = 'diagnosis' THEN {RELEVANT_DIAGNOSIS}
           ELSE EXISTS (FROM ({CODE_LISTS}) AS listed WHERE list_name = kind AND listed.code = records.code) END
"""

EXPORTED_CHART_ENTRIES = r"""
SELECT subject_id::VARCHAR AS patient_id, itemid AS code, date_trunc('second', charttime) AS ts, valuenum AS value
FROM chart_events
WHERE charttime IS NOT NULL AND isfinite(valuenum) AND itemid != '' AND NOT regexp_matches(itemid, '[,"\r\n]')
"""
